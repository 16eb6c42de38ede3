"""The corpus operators against brute force, round trips and held-out accuracy, on small rows made up here."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.util import PythonEvalType

from placepulse.llm import (
    languages,
    mixing,
    near_duplicates,
    personal_data,
    pieces,
    quality,
    repeated_passages,
    secrets,
    text_fingerprints,
    vector_search,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **extra):
    """Documents with odd columns besides their own."""
    rows = [(i, t, "en", None if i % 5 == 4 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("x")).withColumn("size", F.lit(-1))


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_near_duplicates_equal_brute_force(spark):
    base = words(400, 1)
    texts = [base, base + " end", base, None, "", " \n", words(400, 2), "one two", "x " * 30000] + [
        base.replace(" ", f" z{i} ", 1) for i in range(20)
    ]
    got = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    prints = [near_duplicates.simhash(t) & (2**64 - 1) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(component))
    kept = near_duplicates.without_near_duplicates(documents(spark, texts).union(documents(spark, texts)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component))


def test_large_groups_are_linked_block_by_block(spark):
    members = [(1 << a) | (1 << b) for a in range(12) for b in range(a)]
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(m,) for m in members], "fingerprint long"), 8)
    reached, frontier = {members[0]}, [members[0]]
    pairs = [(r.a, r.b) for r in links.collect()]
    while frontier:
        one = frontier.pop()
        for a, b in pairs:
            for x, y in ((a, b), (b, a)):
                if x == one and y not in reached:
                    reached.add(y)
                    frontier.append(y)
    assert reached == set(members)
    assert all((a ^ b).bit_count() <= 3 for a, b in pairs)


def test_personal_data_is_found_and_masked(spark):
    # Made up for this test: no real address, card or number.
    texts = ["mail a@b.c+d@e.f now", "1.2.3.4.5.6.7.8 999.1.1.1", "card 4111 1111 1111 1111.", "+1 (234) 555-0100!", None, ""]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    spans = {i: [(s["kind"], s["start"], s["end"]) for s in r.spans] for i, r in found.items()}
    assert spans == {
        0: [("email", 5, 10), ("email", 10, 16)], 1: [("ip", 0, 7), ("ip", 8, 15)], 2: [("card", 5, 24)],
        3: [("phone", 0, 17)], 4: [], 5: [],
    }
    clean = personal_data.sanitise(documents(spark, texts))
    assert clean.columns == documents(spark, texts).columns
    assert {r.doc_id: r.text for r in clean.collect()}[2] == "card [CARD]."


def test_words_that_reveal_a_person_are_found(spark):
    # Made up for this test.
    texts = [f"{words(30, i)} call zanzibarian +1 (234) 555-0100 {words(30, 100 + i)}" for i in range(6)]
    found = personal_data.find_personal_data(documents(spark, texts + [words(60, 50 + i) + " call" for i in range(40)]))
    assert {s["value"] for r in found.collect() for s in r.revealing} == {"zanzibarian"}


def test_copies_do_not_hide_revealing_words(spark):
    # Made up for this test.
    shared = f"{words(60, 1)} zanzibarian +1 (234) 555-0100 {words(60, 2)}"
    found = personal_data.find_personal_data(documents(spark, [shared] * 30 + [words(60, 50 + i) for i in range(40)]))
    revealing = [{s["value"] for s in r.revealing} for r in found.collect() if r.doc_id < 30]
    assert all("zanzibarian" in own for own in revealing)


def test_revealing_words_are_masked_wherever_they_stand(spark):
    # Made up for this test.
    texts = [f"call zanzibarian +1 (234) 555-0100 {words(9, i)}" for i in range(60)]
    texts[0] += f" {words(60, 98)} Zanzibarian, zanzibarians."
    texts += [f"{words(60, 200 + i)} call" for i in range(200)]
    texts.append(f"{words(60, 99)} ZANZIBARIAN")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(documents(spark, texts)).collect()}
    assert not [i for i, text in clean.items() if re.search(r"\bzanzibarian\b", text, re.IGNORECASE)]
    assert clean[0].endswith("zanzibarians.")


def test_mix_meets_its_targets(spark):
    docs = documents(spark, [words(1 + i % 40, i) for i in range(900)] + [None, ""])
    rows = mixing.mix_documents(docs).collect()
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), rel=0.01)
    assert all(r.taken <= 2 * r["size"] for r in rows)
    assert sorted(rows) == sorted(mixing.mix_documents(docs.repartition(5)).collect())
    assert mixing.mixed_corpus(docs).agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in rows)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8))
    vectors[10] = vectors[11]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    table = vector_search.on_grid(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = vector_search.top_k(table, table.where("vec_id % 20 = 0"), 7).collect()
    exact = np.floor(vectors * 64).astype(np.int64)
    expected = []
    for q in range(0, 300, 20):
        scores = exact @ exact[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:7]
        expected.extend((q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1))
    assert sorted(map(tuple, got)) == sorted(expected)


def test_pieces_give_the_text_back_and_the_best_come_first():
    vocabulary = pieces.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    encoder = pieces.Encoder(vocabulary)
    for text in ["", " ", "the  cat,\nsat. ", "▁ é 语😀\x00", "a" * 3000, words(500, 9)]:
        assert pieces.decode(encoder.encode(text), vocabulary) == text
        scores = [score for score, _ in encoder.n_best(text, 3)]
        assert scores == sorted(scores, reverse=True)

    def every_way(text):
        if not text:
            return [0.0]
        heads = (text[:n] for n in range(1, len(text) + 1) if text[:n] in vocabulary.ids)
        return [vocabulary.scores[vocabulary.ids[h]] + rest for h in heads for rest in every_way(text[len(h) :])]

    assert [s for s, _ in encoder.n_best("in the", 3)] == pytest.approx(sorted(every_way(" in the"), reverse=True)[:3])


def test_all_best_segmentations_are_returned(spark):
    vocabulary = pieces.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))

    def every_way(text):
        if not text:
            return [[]]
        heads = (text[:n] for n in range(1, len(text) + 1) if text[:n] in vocabulary.ids)
        return [[vocabulary.ids[h], *rest] for h in heads for rest in every_way(text[len(h) :])]

    texts = ["in the", "aaaa aaa", "the cat sat", "é 语😀 the", "a" * 60, "", None]
    rows = pieces.encode_documents(documents(spark, texts), vocabulary, n=5).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        if not text:
            assert row.next_piece_ids == (None if text is None else [])
            continue
        found = [row.piece_ids, *row.next_piece_ids]
        assert len(found) == len(row.best_scores) == len(set(map(tuple, found))) == 5
        assert {pieces.decode(ids, vocabulary) for ids in found} == {text}
        if text.isascii():
            assert [sum(vocabulary.scores[ids]) for ids in found] == pytest.approx(row.best_scores)
        if len(text) < 12 and text.isascii():
            best = sorted((sum(vocabulary.scores[ids]) for ids in every_way(f" {text}")), reverse=True)
            assert row.best_scores == pytest.approx(best[:5])


def test_piece_ids_go_to_spark_as_arrow_arrays(spark):
    vocabulary = pieces.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    encoded = pieces.encode_documents(documents(spark, ["in the", None]), vocabulary)
    assert f"], {PythonEvalType.SQL_SCALAR_ARROW_ITER_UDF}" in encoded._jdf.queryExecution().executedPlan().toString()
    assert encoded.where("doc_id < 0").collect() == []


def test_pieces_stay_the_same_when_words_are_forgotten(monkeypatch):
    vocabulary = pieces.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    texts = ["the cat sat on the mat", None, "é 语😀 the", "", f"a {'long' * 20} word, 语", "on the mat sat 😀"] * 2
    fresh = [None if t is None else pieces.Encoder(vocabulary).encode(t).tolist() for t in texts]
    together = [ids for rows in pieces.Encoder(vocabulary).encode_all(texts, 3) for ids, _, _ in rows]
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 4)
    monkeypatch.setattr(pieces, "_CHARS_TOGETHER", 10)
    forgetful = [ids for rows in pieces.Encoder(vocabulary).encode_all(texts, 3) for ids, _, _ in rows]
    for found in (together, forgetful):
        assert [None if ids is None else ids.tolist() for ids in found] == fresh


def test_quality_is_learned_from_all_pairs(spark):
    pick = np.random.default_rng(4)
    good = pick.random(300) < 0.7
    x = pick.normal(size=(300, 3)) + good[:, None] * [1.0, 0.5, 0.0]
    rows = [(bool(g), *map(float, v)) for g, v in zip(good, x, strict=True)]
    rows = spark.createDataFrame(rows, "good boolean, x0 double, x1 double, x2 double")
    weights = np.array([0.9, 0.4, -0.2])
    apart = (x[good][:, None] - x[~good]).reshape(-1, 3)
    p = 1 / (1 + np.exp(-apart @ weights))
    gradient, curvature = quality.slopes(rows, weights)
    assert gradient == pytest.approx((1 - p) @ apart / len(apart), abs=1e-4)
    assert curvature == pytest.approx((apart * (p * (1 - p))[:, None]).T @ apart / len(apart), abs=1e-3)
    values = rows.select(F.col("x0").alias("value"))
    ordered = np.sort(x[:, 0])
    for below in (1, 90, 299):
        assert quality.halfway(values, below) == (ordered[below - 1] + ordered[below]) / 2


def test_longest_common_extension_equals_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ("".join(rng.choice("abé") for _ in range(rng.randint(0, 30))) for _ in range(2))
        i, j = rng.randint(0, len(a)), rng.randint(0, len(b))
        expected = len(os.path.commonprefix([a[i:], b[j:]]))
        assert text_fingerprints.PrefixHashes(a).common_extension(i, text_fingerprints.PrefixHashes(b), j) == expected
    assert text_fingerprints.fingerprint(None) == text_fingerprints.fingerprint("")


def test_changes_at_both_ends_leave_texts_alike():
    text = words(900, 5)
    edited = text.replace(" ", " changed ", 1)[:-20] + " changed " + text[-20:]
    one, other, unrelated = map(text_fingerprints.fingerprint, (text, edited, words(900, 6)))
    assert text_fingerprints.likeness(one, other) > 0.9
    assert text_fingerprints.likeness(one, unrelated) < 0.1


def test_assigned_secrets_are_candidates_without_their_names(spark):
    # Made up for this test: no real secret.
    texts = {
        "TOKEN=24be64cd0f1e8a7b24be64cd": "24be64cd0f1e8a7b24be64cd",
        "https://example.org/?x=1&api_key=Zq8rT2&y=2": "Zq8rT2",
        "DB_PASSWORD=hunter": "hunter",
        'password = "correct horse"': "correct horse",
        '{"secret": "a1"}': "a1",
        "see QUJDREVGR0hJSktMTU5PUDE= here": "QUJDREVGR0hJSktMTU5PUDE=",
        "nothing: here, authors: many": None,
    }
    found = secrets.candidates(documents(spark, list(texts))).collect()
    assert {r.doc_id: r.value for r in found} == {i: v for i, v in enumerate(texts.values()) if v}
    assert len(found) == 6


def test_repeated_passages_are_found_inside_other_text(spark):
    shared = words(60, 77)
    texts = [f"{words(80, i)} {shared} {words(50, 200 + i)}" for i in range(5)] + [words(200, 400), None, "", "the " * 500]
    found = {r.doc_id: r.passages for r in repeated_passages.repeated_passages(documents(spark, texts)).collect()}
    assert set(found) == set(range(5))
    assert all(p.remove == (i > 0) for i, own in found.items() for p in own)


def test_changed_paragraphs_are_linked(spark):
    paragraph = words(50, 3).split()
    changed = [*paragraph[:25], "changed", *paragraph[26:]]
    texts = [f"{words(30, i)}\n{' '.join(p)}\n{words(40, 10 + i)}" for i, p in enumerate((paragraph, changed))]
    found = {r.doc_id: r.passages for r in repeated_passages.repeated_passages(documents(spark, texts)).collect()}
    assert [(p.first_word, p.last_word, p.remove) for p in found[1] if p.last_word - p.first_word == 49] == [(30, 79, True)]


def test_bands_find_what_brute_force_finds():
    similar = together = 0
    for seed in range(1000):
        one = words(50, seed).split()
        other = list(one)
        other[5 + seed % 40] = "changed"
        prints = [repeated_passages.shingle_hashes(" ".join(p)) for p in (one, other)]
        a, b = map(set, prints)
        keys = [repeated_passages.band_keys(p, np.array([0]), np.array([50])) for p in prints]
        similar += len(a & b) >= 0.8 * len(a | b)
        together += bool((keys[0] == keys[1]).any())
    assert similar == 1000
    assert together >= 985


def test_every_text_as_long_as_a_passage_has_one():
    for n in range(24, 100):
        for seed in range(5):
            hashes = repeated_passages.shingle_hashes(words(n, seed))
            starts = repeated_passages.passage_starts(hashes)
            assert len(starts) and starts.max() + 24 <= n


def test_models_hold_out_their_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged = quality.document_quality(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet").join(judged, "doc_id")
    assert labels.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
    named = languages.document_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert named.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_unknown_languages_are_rejected_and_short_texts_kept(spark):
    known = [words(100, i) for i in range(30)]
    foreign = re.sub("[a-h]", lambda m: chr(ord(m[0]) + 1000), words(300, 5))
    kept = languages.in_known_language(documents(spark, [*known, "abc", None, "", "123"]))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(31))
    assert not languages.train(documents(spark, known)).nearest(foreign)[2]


def test_empty_tables_give_empty_results(spark):
    empty = documents(spark, ["x"]).limit(0)
    for result in (
        near_duplicates.near_duplicate_groups(empty), personal_data.find_personal_data(empty),
        mixing.mix_documents(empty), repeated_passages.repeated_passages(empty), languages.in_known_language(empty),
    ):
        assert result.count() == 0
