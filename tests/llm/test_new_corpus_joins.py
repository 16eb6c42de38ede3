"""Shingle join, token alignment and conversation repair, against brute force on small rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from placepulse.llm import conversation_repair as repair
from placepulse.llm import shingle_join, token_alignment

DOCS = "doc_id long, text string, keys string, block int, content int, component int"


def _docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", 1, 2, 3) for i, t in texts], DOCS)


# Shingle join


def _shingles(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(sets):
    """Smallest linked id of every document, comparing all pairs."""
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_shingle_components_equal_brute_force(spark, monkeypatch):
    # Small groups, so that the made-up cluster of near copies is split over several.
    monkeypatch.setattr(shingle_join, "GROUP_LIMIT", 8)
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one two", "One  TWO", "one two three", "Ä b c d e", "ä b c d e", "a b c d e f"]
    passage = pick.choices(vocabulary, k=30)
    for _ in range(12):
        words = pick.choices(vocabulary, k=pick.choice([5, 9, 60, 200]))
        texts.append(" ".join(words))
        for _ in range(5):
            words = list(words)
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
            texts.append(" ".join(words) + pick.choice(["", " ", "\n"]))
        texts.append(" ".join(words + passage))
    base = pick.choices(vocabulary, k=80)
    for _ in range(60):
        base[pick.randrange(80)] = pick.choice(vocabulary)
        texts.append(" ".join(base))
    texts += texts[20:24] + ["long " * 70_000 + "end"]
    pick.shuffle(texts)
    rows = list(enumerate(texts, 3))
    wanted = _components({i: _shingles(t) for i, t in rows})
    assert len(set(wanted.values())) < len(rows) - 50
    got = shingle_join.shingle_components(_docs(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == wanted
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(_shingles(t)) for i, t in rows}


def test_shingle_components_of_no_rows_repeated_rows_and_missing_ids(spark):
    assert shingle_join.shingle_components(_docs(spark, [])).collect() == []
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (None, "alone"), (None, None)]
    got = shingle_join.shingle_components(_docs(spark, rows)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("1", "1"), ("1", "1"), ("None", "1"), ("None", "None"), ("None", "None")]


def test_similarity_is_exact_on_the_border():
    a = np.arange(100, dtype=np.uint64) * np.uint64(7919)
    for shared, linked in ((88, False), (89, True)):
        # 89 of 111 is 80.2 percent, 88 of 112 is 78.6.
        b = np.sort(np.concatenate([a[:shared], np.arange(100 - shared, dtype=np.uint64) + np.uint64(10**9)]))
        assert bool(shingle_join.linked_sets(np.array([1, 2]), [a, b])) is linked
    assert shingle_join.linked_sets(np.array([1, 2]), [a[:4], a[:5]]) == [(1, 2)]


# Token alignment


@pytest.fixture(scope="module")
def files():
    return token_alignment.TokenizerFiles.read()


def _brute_groups(text, aligner):
    """Groups from the tokens of the whole text and their bytes alone."""
    if not text:
        return []
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids
    b = aligner.b.encode(text)
    spelled = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
    if any(b"".join(s) != (" " + text).encode() for s in spelled):
        return []
    a_ends, b_ends = (list(itertools.accumulate(map(len, s))) for s in spelled)
    cuts = sorted(set(a_ends) & set(b_ends))
    return [
        ([i for i, e in zip(a, a_ends) if low < e <= high], [i for i, e in zip(b, b_ends) if low < e <= high])
        for low, high in zip([0, *cuts], cuts)
    ]


ODD_TEXTS = [
    None, "", " ", "  ", "a", "a ", " a  b ", "\n\n x \t y", "日本語 テキスト 😀😀 ｱ", "<s> </s> <unk> <0x0A> <|endoftext|>", "▁ spelled as a space",
    "it's they'll 12345 3.14", "é é ﬁ", "　wide space\x1c.", "x" * 3000, "👩‍👩‍👧 family", "long word " * 3000,
]


def test_groups_equal_those_of_the_whole_text(files):
    aligner = token_alignment.Aligner(files)
    pick = random.Random(2)
    letters = [*"ab the\n\t  é日😀'st<>019.,-_", "\x85", " ", "<s>", "  ", "́", "the", " and"]
    for text in ODD_TEXTS + ["".join(pick.choices(letters, k=pick.randrange(30))) for _ in range(1500)]:
        assert token_alignment.align_text(text, files) == _brute_groups(text, aligner), repr(text)


def test_corpus_counts_equal_brute_force(spark, files):
    aligner = token_alignment.Aligner(files)
    rows = list(enumerate(ODD_TEXTS + ["the cat sat", "the cat, the dog", "The Cat sat", "the cat sat"], 10))
    groups = {i: _brute_groups(t, aligner) for i, t in rows}
    links = {i: Counter((a, b) for ids, others in g for a in ids for b in others) for i, g in groups.items()}
    documents = Counter(pair for held in links.values() for pair in held)
    highest = {}
    for (a, _), n in documents.items():
        highest[a] = max(n, highest.get(a, 0))
    got = token_alignment.align_documents(_docs(spark, rows), files, block_pairs=40).collect()
    assert len(got) == len(rows)
    for r in got:
        g, held = groups[r.doc_id], links[r.doc_id]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert r[1:] == (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(held.values()),
            sum(n for (a, b), n in held.items() if documents[a, b] == highest[a]),
            sum(n * documents[pair] for pair, n in held.items()), hashlib.sha256(text.encode()).hexdigest() if g else "",
        )


def test_alignment_of_no_rows_and_repeated_rows(spark, files):
    assert token_alignment.align_documents(_docs(spark, []), files).collect() == []
    got = token_alignment.align_documents(_docs(spark, [(1, "a"), (1, "a"), (None, "a"), (2, None)]), files).collect()
    assert sorted((str(r.doc_id), r.n_links, r.count_sum) for r in got) == [("1", 1, 3), ("1", 1, 3), ("2", 0, 0), ("None", 1, 3)]


def test_words_are_tokenized_once(files, monkeypatch):
    aligner = token_alignment.WordAligner(token_alignment.Aligner(files))
    seen = []
    align = aligner.aligner.align
    monkeypatch.setattr(aligner.aligner, "align", lambda text: seen.append(text) or align(text))
    texts = ["the cat saw the dog", "the dog saw the cat\nand the cat", "a dog"]
    found = [t.groups for t in aligner.align_all(texts * 50)]
    assert sum(map(len, seen)) < 50
    assert found[:3] == [aligner.aligner.write(align(t), np.array([len(align(t).cuts) - 1]))[0].replace("\n", "") for t in texts]


def test_no_row_grows_with_the_number_of_documents(spark, files):
    rows = _docs(spark, [(i, f"cat {i} dog {i % 7}") for i in range(400)]).coalesce(1)
    blocks = token_alignment.aligned_blocks(rows, files, block_pairs=100).collect()
    assert sum(r.pair is None for r in blocks) == 400
    assert max(len(r.at or r.pair) for r in blocks) <= 110


# Conversation repair


def _cheapest(sequence):
    """Cost and edits by trying everything, for short sequences of turn symbols."""
    found = []

    def go(i, roles, cost, edits, inserted):
        if cost > 4 * len(sequence) or not re.fullmatch("s?(ua)*u?", roles):
            return
        if i == len(sequence) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        if inserted < 2:
            for role in "ua":
                go(i, roles + role, cost + 3, edits + "I", inserted + 1)
        if i < len(sequence):
            symbol = sequence[i]
            go(i + 1, roles, cost + 4, edits + "D", 0)
            if symbol != "-":
                extra = 3 if symbol.isupper() else 0
                go(i + 1, roles + symbol.lower(), cost + extra, edits + "K", 0)
                for role in "ua":
                    go(i + 1, roles + role, cost + extra + 3, edits + "R", 0)

    go(0, "", 0, "", 0)
    return min(found)


def test_cheapest_edits_equal_brute_force():
    pick = random.Random(3)
    sequences = ["", *("".join(pick.choices("-suaxSUAXuaua", k=pick.randint(1, 4))) for _ in range(200))]
    assert repair.cheapest_edits(sequences) == [_cheapest(s) for s in sequences]


def test_compressed_sequences_spell_the_originals():
    pick = random.Random(4)
    texts = ["".join(pick.choices("suaUA", k=pick.randrange(300))) for _ in range(50)]
    short, rules = repair.compress(texts)

    def spell(text):
        return "".join(spell(rules[c]) if c in rules else c for c in text)

    assert [spell(t) for t in short] == texts and sum(map(len, short)) < sum(map(len, texts)) / 2


def test_repairing_made_up_conversations(spark):
    # Invented chat turns: sound, without an answer, with a blank and a repeated turn, and with missing values.
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hi.", 0), (1, 2, "assistant", "Hello!", 0),
        (2, 0, "user", "Hi.", 0), (2, 3, "user", "Still there", 0),
        (3, 0, "user", "Hi.", 0), (3, 0, "user", "Hi.", 0), (3, 1, "assistant", " \n", 0), (3, 2, "assistant", "Yes. ", 0),
        (4, None, None, None, 0), (None, 5, "user", "Who am I?", 0),
    ], "conv_id long, turn int, role string, text string, place int")
    asked = turns.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    got = {r.conv_id: r for r in repair.repair_report(turns.drop("place"), asked).collect()}
    said = {
        1: ("KKK", 0, "system:Be kind.\nuser:Hi.\nassistant:Hello!"), 2: ("KD", None, None),
        3: ("KDDK", 8, "user:Hi.\nassistant:Yes. "), 4: ("D", 4, ""), None: ("KI", 3, "user:Who am I?\nassistant:"), 9: ("", 0, ""),
    }
    assert set(got) == set(said)
    for key, (audit, cost, text) in said.items():
        if text is not None:
            assert (got[key].audit, got[key].cost) == (audit, cost)
            assert got[key].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    two, three = got[2], got[3]
    # Giving the broken-off turn to the assistant costs 6, deleting it and adding an answer 7.
    assert (two.audit, two.cost, two.gaps, two.truncated, two.illegal) == ("KR", 6, 2, 1, 1)
    assert (three.blank, three.duplicate, three.gaps, three.illegal) == (1, 1, 0, 2)
    assert repair.repair_report(turns.drop("place").limit(0), asked.limit(0)).collect() == []
