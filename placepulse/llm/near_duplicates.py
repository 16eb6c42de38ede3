"""Near-duplicate documents by SimHash fingerprints, with pigeonring candidate filtering.

Every document gets a 64-bit fingerprint; documents whose fingerprints differ in few bits are near copies.
Pairs are found without comparing everything with everything:

* Equal fingerprints are one class, so thousands of copies cost one row in the search.
* A fingerprint is a ring of four 16-bit segments. If two fingerprints differ in at most ``3`` bits, then some
  segment starts a chain whose first 1, 2 and 3 segments differ in at most 0, 1 and 2 bits together (each
  prefix of the chain stays within its proportional share of the budget). So that segment is equal, and so is
  one half of the next: these 24 bits are the join key, and the rest of the chain is checked before the full
  distance.
* Within a key's group only the links of a spanning forest are emitted, never all pairs. A group larger than
  ``GROUP_LIMIT`` is compared block against block in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.operators.components import connected_components
from placepulse.sources.raw import read_table
from placepulse.sources.scratch import materialize

MAX_DISTANCE = 3
SHINGLE_WORDS = 3
# Most fingerprints that one task compares with each other.
GROUP_LIMIT = 4096

_HASH_SEED = 42
_HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text; 0 for a text that is NULL or has no words.

    A-Z are lower-cased, words are runs without ASCII white space, and a text with fewer words than a shingle
    is one shingle. A bit is set if more than half of the shingles' hashes have it set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [words]
    else:
        shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), _HASH_SEED) for s in shingles], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[start : start + _HASHES_AT_ONCE].view(np.uint8)
        counts += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the text column replaced by ``fingerprint`` (long)."""

    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    kept = [c for c in docs.columns if c != text_col]
    return docs.select(*kept, fingerprint(F.col(text_col)).alias("fingerprint"))


def ring_keys(fingerprints: DataFrame) -> DataFrame:
    """``(key, fingerprint)``: eight rows per fingerprint, two for each start of a chain around the ring."""
    keys = []
    for start in range(4):
        turned = F.col("fingerprint")
        if start:
            turned = F.shiftrightunsigned(turned, 16 * start).bitwiseOR(F.shiftleft(turned, 64 - 16 * start))
        for half in range(2):
            first = turned.bitwiseAND(F.lit(0xFFFF))
            second = F.shiftrightunsigned(turned, 16 + 8 * half).bitwiseAND(F.lit(0xFF))
            keys.append((first + F.shiftleft(second, 16) + F.lit((2 * start + half) << 24)).cast("int"))
    return fingerprints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")


def _chain_masks(start: int) -> list[np.uint64]:
    """Bit masks of the first two and the first three segments of the chain that begins at ``start``."""
    masks = []
    for length in (2, 3):
        bits = 0
        for segment in range(start, start + length):
            bits |= 0xFFFF << (16 * (segment % 4))
        masks.append(np.uint64(bits))
    return masks


def linked_in_group(key: int, members: np.ndarray) -> list[tuple[int, int]]:
    """Links of a spanning forest over ``members`` (distinct signed fingerprints) within the distance."""
    two, three = _chain_masks(key >> 25)
    rest = np.unique(np.asarray(members, dtype=np.int64)).view(np.uint64)
    links: list[tuple[int, int]] = []
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            differing = rest ^ one
            near = np.bitwise_count(differing & two) <= 1
            if near.any():
                near &= np.bitwise_count(differing & three) <= 2
                near &= np.bitwise_count(differing) <= MAX_DISTANCE
            if near.any():
                found = rest[near]
                signed = int(np.uint64(one).view(np.int64))
                links.extend((signed, int(x)) for x in found.view(np.int64))
                frontier.extend(found)
                rest = rest[~near]
    return links


def groups_in_blocks(keyed: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``(key, members)`` from ``(key, member)``, for keys with several members.

    A group of more than ``group_limit`` members is cut into blocks, and every two blocks meet in a row of their
    own, so all members of a key still meet but no task holds them all.
    """
    large = (
        keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group_limit)
        .select("key", F.ceil(2 * F.col("n") / F.lit(group_limit)).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    split = (
        keyed.join(materialize(large), "key", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .select("key", "member", block.alias("own"), other.alias("other"))
        .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "member")
    )
    groups = split.groupBy("key", "low", "high").agg(F.collect_list("member").alias("members"))
    return groups.where(F.size("members") > 1).select("key", "members")


def fingerprint_links(fingerprints: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``(a, b)``: links between distinct fingerprints that differ in at most ``MAX_DISTANCE`` bits.

    The links connect exactly the fingerprints that all such pairs would connect.
    """
    groups = groups_in_blocks(ring_keys(fingerprints).withColumnRenamed("fingerprint", "member"), group_limit)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for k, m in zip(batch["key"], batch["members"], strict=True) for x in linked_in_group(k, m)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return groups.mapInPandas(link, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id among all documents reachable through links of near-equal fingerprints,
    the document itself included. Rows with a NULL or empty text share fingerprint 0 and are linked like any
    other; repeated rows stay repeated; a NULL id never names a group unless the group has no other. An empty
    table gives an empty result.
    """
    marked = materialize(with_fingerprints(docs.select(id_col, text_col), text_col, shingle_words))
    classes = materialize(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    stars = connected_components(fingerprint_links(classes.select("fingerprint")))
    rooted = classes.join(stars, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    rooted = materialize(rooted)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = materialize(rooted.join(named, "root").select("fingerprint", "component_id"))
    return marked.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id, columns unchanged.

    Of repeated rows one stays.
    """
    key = F.xxhash64("doc_id", "text").alias("row_key")
    identity = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key).alias("identity")
    groups = near_duplicate_groups(docs.select(identity, "text"), "identity")
    kept = materialize(
        groups.groupBy("component_id").agg(F.count_if(F.col("identity") == F.col("component_id")).alias("times"))
        .select("component_id.row_key", "times")
    )
    whole = docs.select(key, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    # Always by shuffling, so that a small corpus and a large one run by the same plan. Only the narrow side is hashed.
    found = whole.join(kept.hint("shuffle_hash"), "row_key")
    if not kept.where("times > 1").isEmpty():
        found = found.dropDuplicates(["row_key"])
    return found.select("document.*")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
