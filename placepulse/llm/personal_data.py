"""Finding and sanitising personal data, with the words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their form. Masking them isn't always
enough: a word that appears in the corpus almost only beside one person's number still points to that person. How
much a word discloses is estimated from the corpus, as in information-theoretic sanitisation: the pointwise mutual
information of the word and the entity, as a share of the information in the entity itself. Near 1, whoever reads
the word knows the entity. Above ``GENERALISE_FROM`` such a word is replaced by its kind, above ``REMOVE_FROM`` it is
taken out, wherever in the corpus it stands.

Words are counted over the whole corpus. Everything runs in Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.sources.raw import read_table
from placepulse.sources.scratch import materialize

# Words on either side of an entity that are taken as its context, searched within so many characters.
CONTEXT_WORDS = 5
CONTEXT_CHARS = 120
# Times that a word must have been seen with an entity before it is judged. Copies of a text count like any other.
MIN_CONTEXTS = 2
GENERALISE_FROM = 0.95
REMOVE_FROM = 0.98

KINDS = ("email", "ip", "card", "phone")

# The possessive quantifiers and the conditions on where a match starts change no match. They keep the time linear
# in the length of a text that is one long run of such characters.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_WORD = r"\p{L}{3,}+"
_MARK = "\u0001"
_SPAN = "struct<kind:string,start:int,end:int,value:string>"


def find_matches(text: Column, pattern: str | Column, kind: str, offset: Column | int = 0) -> Column:
    """All matches as ``(kind, start, end, value)``, in code points; ``text`` must not hold the mark."""
    parts = F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK, -1)
    shift = offset if isinstance(offset, Column) else F.lit(offset)
    start = F.struct(
        shift.cast("int").alias("at"), F.lit(False).alias("inside"), F.array().cast(f"array<{_SPAN}>").alias("found")
    )

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        match = F.struct(
            F.lit(kind).alias("kind"), state["at"].alias("start"), end.alias("end"), part.alias("value")
        )
        found = F.when(state["inside"], F.concat(state["found"], F.array(match))).otherwise(state["found"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), found.alias("found"))

    return F.aggregate(parts, start, step, lambda state: state["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """The check digit of card numbers: every second digit from the right counts double, its own digits summed."""
    size = F.length(digits)

    def worth(i: Column) -> Column:
        digit = F.substring(digits, size - i, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 0, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(F.sequence(F.lit(0), size - 1), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(span: Column) -> Column:
    value = span["value"]
    digits = _digits(value)
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    is_card = F.length(digits).between(16, 19)
    return (
        F.when(span["kind"] == "ip", value.rlike(rf"^{byte}\.{byte}\.{byte}\.{byte}$"))
        .when(span["kind"] == "card", F.when(is_card, _passes_luhn(digits)).otherwise(F.lit(False)))
        .when(span["kind"] == "phone", F.length(digits).between(8, 15))
        .otherwise(F.lit(True))
    )


def _none() -> Column:
    return F.array().cast(f"array<{_SPAN}>")


def personal_spans(text: Column) -> Column:
    """The personal data of a text by its form, ordered by kind, then start; empty for NULL."""
    present = {
        "email": F.contains(text, F.lit("@")),
        "ip": F.contains(text, F.lit(".")) & text.rlike(r"[0-9]\.[0-9]"),
        "card": text.rlike("[0-9][ -]?[0-9]"),
        "phone": F.contains(text, F.lit("+")),
    }
    kinds = [F.when(present[k], F.filter(find_matches(text, _PATTERNS[k], k), _valid)).otherwise(_none()) for k in KINDS]
    return F.concat(*kinds)


def without_marks(text: Column) -> Column:
    """``text`` without NULL, and with the mark replaced by another control character of the same length."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.contains(text, F.lit(_MARK)), F.translate(text, _MARK, "\u0002")).otherwise(text)


def _entity(span: Column) -> Column:
    """What names the entity, however its number or address is written."""
    name = F.when(span["kind"].isin("card", "phone"), _digits(span["value"])).otherwise(F.lower(span["value"]))
    return F.xxhash64(span["kind"], name)


def _neighbours(span: Column) -> Column:
    """Words beside an entity, with what names the entity."""
    text, spans = F.col("plain"), F.col("spans")
    left_from = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    left = F.substring(text, left_from + 1, span["start"] - left_from)
    right = F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS))
    # A word that the edge of the window may have cut is none.
    before = F.filter(find_matches(left, _WORD, "word", left_from), lambda w: (w["start"] > left_from) | (left_from == 0))
    after = F.filter(
        find_matches(right, _WORD, "word", span["end"]), lambda w: w["end"] < span["end"] + CONTEXT_CHARS
    )
    words = F.concat(
        F.slice(before, F.greatest(F.size(before) - CONTEXT_WORDS + 1, F.lit(1)), CONTEXT_WORDS),
        F.slice(after, 1, CONTEXT_WORDS),
    )
    free = F.filter(words, lambda w: ~F.exists(spans, lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    entity = _entity(span)
    return F.transform(
        free,
        lambda w: F.struct(
            entity.alias("entity"), F.lower(w["value"]).alias("word"), w["start"].alias("start"),
        ),
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _occurrences(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``(row_key, revealing)``: every place in ``docs`` where one of ``words`` (``word, kind``) stands, in any case."""
    every = F.array_distinct(F.regexp_extract_all("text", F.lit(f"({_WORD})")))
    written = docs.select(_row_key().alias("row_key"), F.explode(every).alias("written"))
    named = materialize(
        written.join(words, F.lower("written") == F.col("word")).groupBy("row_key")
        .agg(F.collect_set(F.struct("written", "kind")).alias("named"))
    )
    # Only letters stand in a word, so it is its own pattern.
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("named.written", "|"), F.lit(r")(?!\p{L})"))
    kinds = F.map_from_entries("named")
    places = F.transform(
        find_matches(F.col("plain"), pattern, "word"),
        lambda w: F.struct(F.element_at(kinds, w["value"]).alias("kind"), w["start"], w["end"], w["value"]),
    )
    texts = docs.select(_row_key().alias("row_key"), without_marks(F.col("text")).alias("plain"))
    return texts.join(named, "row_key").select("row_key", places.cast(f"array<{_SPAN}>").alias("revealing"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key`` (a hash of id and text), ``spans`` found by form and, from the
    corpus, ``revealing`` words: arrays of ``(kind, start, end, value)`` in code points, ends exclusive.

    A NULL text has no spans. Repeated rows each get the same spans. Nothing is found in an empty table.
    """
    found = materialize(
        docs.select("doc_id", _row_key().alias("row_key"), without_marks(F.col("text")).alias("plain"))
        .withColumn("spans", personal_spans(F.col("plain")))
        .withColumn("beside", F.flatten(F.transform("spans", _neighbours)))
        .drop("plain")
        .withColumn("row", F.monotonically_increasing_id())
    )
    beside = found.select("row", F.explode("beside").alias("w")).select("row", "w.*")
    # A word between two mentions of an entity is seen with it twice, but is one word.
    together = materialize(
        beside.groupBy("row", "entity", "word", "start").agg(F.count(F.lit(1)).alias("mentions"))
        .groupBy("entity", "word").agg(F.count(F.lit(1)).alias("together"), F.sum("mentions").alias("mentions"))
        .where(F.col("mentions") >= MIN_CONTEXTS)
    )
    entities = (
        found.select(F.explode("spans").alias("span")).groupBy(_entity(F.col("span")).alias("entity"))
        .agg(F.count(F.lit(1)).alias("entity_seen"))
    )
    words = materialize(
        docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"({_WORD})"))).alias("word"))
        .groupBy(F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("word_seen"))
    )
    corpus_words = words.agg(F.sum("word_seen")).first()[0] or 1
    information = F.log(F.lit(corpus_words) / F.col("entity_seen"))
    kind = F.when(F.max("disclosure") >= REMOVE_FROM, F.lit("removed")).otherwise(F.lit("generalised"))
    disclosing = materialize(
        together.join(words, "word").join(entities, "entity")
        .withColumn("disclosure", 1 + F.log(F.col("together") / F.col("word_seen")) / information)
        .where(F.col("disclosure") >= GENERALISE_FROM)
        .groupBy("word").agg(kind.alias("kind"))
    )
    revealing = materialize(_occurrences(docs, disclosing).dropDuplicates(["row_key"]))
    free = F.filter(
        "revealing", lambda w: ~F.exists("spans", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"]))
    )
    return found.join(revealing, "row_key", "left").select(
        "doc_id", "row_key", "spans", F.coalesce(F.sort_array(free), _none()).alias("revealing")
    )


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _replacement(span: Column) -> Column:
    general = F.when(span["value"].rlike(r"^\p{Lu}"), F.lit("[NAME]")).otherwise(F.lit("[WORD]"))
    return (
        F.when(span["kind"] == "removed", F.lit(""))
        .when(span["kind"] == "generalised", general)
        .otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
    )


def _sanitised(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced; of overlapping spans the first names what stands for all."""
    in_order = F.sort_array(
        F.transform(spans, lambda s: F.struct(s["start"], s["end"], _replacement(s).alias("mask")))
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        pieces = F.when(
            span["start"] >= state["at"], F.concat(state["pieces"], F.array(kept, span["mask"]))
        ).otherwise(state["pieces"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), pieces.alias("pieces"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["pieces"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.aggregate(in_order, start, step, finish)


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked and revealing words generalised or removed, columns unchanged.

    Documents without such spans keep their text as it is, NULL included.
    """
    spans = materialize(
        find_personal_data(docs).select("row_key", F.concat("spans", "revealing").alias("spans"))
        .where(F.size("spans") > 0).dropDuplicates(["row_key"])
    )
    whole = docs.select(_row_key().alias("row_key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("d"))
    text = F.when(F.col("spans").isNull(), F.col("d.text")).otherwise(_sanitised(F.col("d.text"), F.col("spans")))
    # Always by shuffling, so that a small corpus and a large one run by the same plan. Only the narrow side is hashed.
    return whole.join(spans.hint("shuffle_hash"), "row_key", "left").select(
        *(text.alias(c) if c == "text" else F.col(f"d.`{c}`").alias(c) for c in docs.columns)
    )


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the spans found by form, and all spans."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, KINDS), F.sha2(_listed(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("spans", "revealing")).alias("spans"),
    )
