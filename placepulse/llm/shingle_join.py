"""Documents that share most of their word sequences, found by an n-gram Jaccard join.

A document is the set of its five-word shingles; two link when their sets have a Jaccard similarity of 0.8 or more.

* Documents with equal sets are one class, so any number of copies costs one row in the join.
* Classes meet by MinHash keys: 32 of three values each. Two sets with a similarity of 0.8 share none of them once in
  9,000,000,000 pairs, more similar ones more rarely still.
* Where classes meet, they are laid out by size in tiles, so that a set is held against sets of a possible size only.
  Every set has a bitmap that its shingles are hashed into. A bit that one set has and the other lacks is a shingle that
  they don't share, so bit counts bound the overlap from above. Pairs that pass are intersected exactly.

Near copies meet again and again by their 32 keys. So the classes first meet by two keys, in groups of limited size,
which joins most near copies into components. Groups that lie within one component need no further look. Of the others
one member for each component is compared next, and at last every member of the groups that still aren't one component.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.llm.near_duplicates import groups_in_blocks
from placepulse.operators.components import connected_components
from placepulse.sources.raw import read_table
from placepulse.sources.scratch import materialize

SHINGLE_WORDS = 5
# The smallest similarity of linked documents, in percent.
SIMILAR_PERCENT = 80
BANDS = 32
ROWS = 3
# Keys by which classes meet first.
FIRST_BANDS = 2
# Most classes that one task compares with each other.
GROUP_LIMIT = 1024

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.array([xxhash.xxh3_64_intdigest(f"row {i}") | 1 for i in range(BANDS * ROWS)], dtype=np.uint64)
_AT_ONCE = 1 << 16
# Bytes of a text that are hashed at a time.
_SLICE = 1 << 17
_SPACE = re.compile(rb"[ \t-\r]")
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8))
_BASE = 0x9FB21C651E98DF25
_BYTES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``_BASE`` and of its inverse, both modulo 2**64."""
    factors = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], dtype=np.uint64).repeat(length + 1, axis=1)
    factors[:, 0] = 1
    powers, inverses = np.cumprod(factors, axis=1, dtype=np.uint64)
    return powers, inverses


def _hashes_of_words(part: bytes) -> np.ndarray:
    data = np.frombuffer(part, dtype=np.uint8)
    powers, inverses = _powers(1 << max(_SLICE, len(data)).bit_length())
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * powers[: len(data)], out=sums[1:])
    return (sums[edges[1::2]] - sums[edges[::2]]) * inverses[edges[::2]]


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash for every word of a text in UTF-8, in order; words are runs without ASCII white space.

    A word's hash is a polynomial over its bytes, read off running sums over the text. Long texts are taken in slices.
    """
    found, start = [np.empty(0, dtype=np.uint64)], 0
    while start < len(data):
        cut = _SPACE.search(data, start + _SLICE)
        end = cut.start() if cut else len(data)
        found.append(_hashes_of_words(data[start:end]))
        start = end
    return np.concatenate(found)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles, A-Z being lower-cased.

    A text with fewer words than a shingle is one shingle; a NULL text or one without words has none.
    """
    words = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    width = min(SHINGLE_WORDS, len(words))
    hashes = np.full(len(words) - width + 1 if width else 0, width, dtype=np.uint64)
    for i in range(width):
        hashes = (hashes ^ words[i : i + len(hashes)]) * _MIX
        hashes ^= hashes >> np.uint64(29)
    hashes.sort()
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = hashes[1:] != hashes[:-1]
    return hashes[first]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The ``BANDS`` MinHash keys of a set that isn't empty."""
    lowest = np.full(len(_SEEDS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), _AT_ONCE // len(_SEEDS)):
        part = shingles[start : start + _AT_ONCE // len(_SEEDS)]
        mixed = (part[None, :] ^ _SEEDS[:, None]) * _SEEDS[:, None]
        mixed ^= mixed >> np.uint64(32)
        np.minimum(lowest, (mixed * _MIX).min(axis=1), out=lowest)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in lowest.reshape(BANDS, ROWS).T:
        keys = (keys ^ row) * _MIX
        keys ^= keys >> np.uint64(31)
    return keys


def _with_sets(docs: DataFrame) -> DataFrame:
    """``(row_key, doc_id, n_shingles, content, keys)`` for every row; ``content`` is a hash of the set."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text) for text in batch["text"]]
            yield pd.DataFrame({
                "row_key": batch["row_key"], "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "content": np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], dtype=np.uint64).view(np.int64),
                "keys": [band_keys(s).view(np.int64) if len(s) else [] for s in sets],
            })

    named = docs.select(_row_key().alias("row_key"), "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return named.mapInPandas(describe, f"row_key long, doc_id {kind}, n_shingles long, content long, keys array<long>")


def _row_key():
    return F.xxhash64("doc_id", "text")


def _shingles_of(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``(content, shingles)`` for ``classes``, read from the text of one document each."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["shingles"] = [shingle_set(text).view(np.int64) for text in batch.pop("text")]
            yield batch

    # Always by shuffling, so that a small corpus and a large one run by the same plan.
    texts = docs.select(_row_key().alias("row_key"), "text").hint("merge").join(classes.select("row_key", "content"), "row_key")
    return texts.select("content", "text").mapInPandas(read, "content long, shingles array<long>").dropDuplicates(["content"])


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit words for each set, wide enough that the largest set fills less than half of its bits."""
    bits = 1 << max(8, int(2 * max(map(len, sets)) - 1).bit_length())
    maps = np.zeros((len(sets), bits // 8), dtype=np.uint8)
    for row, shingles in zip(maps, sets, strict=True):
        marked = np.zeros(bits, dtype=bool)
        marked[(shingles % np.uint64(bits)).astype(np.int64)] = True
        row[:] = np.packbits(marked)
    return maps.view(np.uint64)


def linked_sets(contents: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links of a spanning forest over sets of similar content.

    The links connect exactly the sets that all pairs of sufficient similarity would connect.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    names = np.asarray(contents)[order]
    sizes = np.array([len(s) for s in sets])
    maps = _bitmaps(sets)
    open_ = np.ones(len(sets), dtype=bool)
    links = []
    for root in range(len(sets)):
        frontier = [root] if open_[root] else []
        open_[root] = False
        while frontier:
            one = frontier.pop()
            size = sizes[one]
            # The tile of sets whose size allows the similarity.
            low = np.searchsorted(sizes, -(-size * SIMILAR_PERCENT // 100))
            high = np.searchsorted(sizes, size * 100 // SIMILAR_PERCENT, side="right")
            tile = low + np.flatnonzero(open_[low:high])
            only_one = np.bitwise_count(maps[one] & ~maps[tile]).sum(axis=1, dtype=np.int64)
            only_other = np.bitwise_count(maps[tile] & ~maps[one]).sum(axis=1, dtype=np.int64)
            most = np.minimum(size - only_one, sizes[tile] - only_other)
            for other in tile[_similar(most, size, sizes[tile])]:
                shared = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
                if _similar(shared, size, sizes[other]):
                    links.append((int(names[one]), int(names[other])))
                    open_[other] = False
                    frontier.append(other)
    return links


def _similar(shared, size, other_size):
    return 100 * shared >= SIMILAR_PERCENT * (size + other_size - shared)


def _links(groups: DataFrame, shingles: DataFrame, split: bool) -> DataFrame:
    """``(a, b)``: links within groups, given as ``(key, content)``.

    A group beyond ``GROUP_LIMIT`` is dealt out by chance to groups of that size, which may miss links, or with
    ``split`` cut into blocks that all meet.
    """
    members = groups.join(shingles, "content").select("key", F.struct("content", "shingles").alias("member"))
    if split:
        grouped = groups_in_blocks(materialize(members), GROUP_LIMIT)
    else:
        large = materialize(
            groups.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / GROUP_LIMIT).alias("parts")).where("parts > 1")
        )
        part = F.pmod(F.xxhash64("key", "member.content"), F.coalesce("parts", F.lit(1)))
        grouped = (
            members.join(large, "key", "left").groupBy("key", part.alias("part"))
            .agg(F.collect_list("member").alias("members")).where(F.size("members") > 1)
        )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for group in batch["members"]:
                unique = {m["content"]: np.asarray(m["shingles"], dtype=np.int64).view(np.uint64) for m in group}
                found += linked_sets(np.array(list(unique), dtype=np.int64), list(unique.values()))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return grouped.select("members").mapInPandas(compare, "a long, b long").distinct()


def _unsettled(shared: DataFrame, links: DataFrame) -> DataFrame:
    """``(key, content, component)`` of the groups that ``links`` don't join into one component.

    Of groups with the same members one is kept.
    """
    stars = connected_components(links)
    placed = materialize(
        shared.join(stars, F.col("content") == F.col("node"), "left")
        .select("key", "content", F.coalesce("component", "content").alias("component"))
    )
    apart = (
        placed.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"),
            F.bit_xor(F.xxhash64("content")).alias("members"), F.sum(F.shiftright(F.xxhash64("content", F.lit(1)), 32)).alias("more"),
        ).where("low != high").groupBy("n", "members", "more").agg(F.min("key").alias("key"))
    )
    return materialize(placed.join(materialize(apart.select("key")), "key"))


def similarity_links(groups: DataFrame, first: DataFrame, shingles: DataFrame) -> DataFrame:
    """``(a, b)``: links that connect all sufficiently similar contents that have a group in common.

    ``groups`` and ``first``, the part of it by which most similar contents meet already, are ``(key, content)``;
    ``shingles`` has the shingles of every content.
    """
    links = materialize(_links(first, shingles, split=False))
    apart = _unsettled(groups, links)
    speakers = apart.groupBy("key", "component").agg(F.min("content").alias("content")).select("key", "content")
    links = materialize(links.union(_links(speakers, shingles, split=False)))
    rest = _unsettled(groups, links)
    return links.union(_links(rest.select("key", "content"), shingles, split=True))


def shingle_components(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Documents without words have an empty set and are linked with nothing. Repeated rows stay repeated; a NULL id names
    a component only if the component has no other. An empty table gives an empty result.
    """
    marked = materialize(_with_sets(docs))
    classes = materialize(
        marked.where("n_shingles > 0").groupBy("content")
        .agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.first("keys").alias("keys"))
    )
    keyed = classes.select("content", F.posexplode("keys").alias("band", "key"))
    met = keyed.groupBy("key").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low != high")
    shared = materialize(keyed.join(materialize(met.select("key")), "key"))
    wanted = classes.join(shared.select("content").distinct(), "content", "left_semi")
    shingles = materialize(_shingles_of(docs, wanted))

    first = shared.where(F.col("band") < FIRST_BANDS)
    links = similarity_links(shared.select("key", "content"), first.select("key", "content"), shingles)
    stars = connected_components(links)
    rooted = materialize(
        classes.join(stars, F.col("content") == F.col("node"), "left")
        .select("content", "first_id", F.coalesce("component", "content").alias("root"))
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    placed = materialize(rooted.join(named, "root").select("content", "component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return marked.drop("keys", "row_key").join(placed, "content", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share most of their word sequences."""
    return shingle_components(read_table(spark, source_dir, "documents"))
