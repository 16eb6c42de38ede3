"""Passages that repeat across documents, found by MinHash and verified by exact Jaccard similarity.

A repeated passage may be a paragraph of its own or stand inside a longer one, so there are two kinds:

* Whole paragraphs (lines) of ``PASSAGE_WORDS`` words or more. Each has a MinHash signature of ``BANDS`` bands of
  ``ROWS`` rows, and paragraphs that agree on a band collide. At a similarity of 0.8, 3 pairs in 1,000 agree on none.
* Pieces of ``PASSAGE_WORDS`` words that start where the text itself says: at the five-word shingle with the smallest
  hash among ``SPACING`` neighbours. Pieces with the same first shingle collide, so any verbatim run of
  ``PASSAGE_WORDS + SPACING`` words is certain to.

Colliding passages with equal shingles are one class. Those that differ are compared exactly; at a Jaccard similarity of
0.8 or more they are linked, and connected components are the clusters. The first place of a cluster stays, the
others are marked for removal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.llm.shingle_join import similarity_links, word_hashes
from placepulse.operators.components import connected_components
from placepulse.sources.raw import read_table
from placepulse.sources.scratch import materialize

SHINGLE_WORDS = 5
PASSAGE_WORDS = 24
SPACING = 24
BANDS = 8
ROWS = 3

_SHINGLES = PASSAGE_WORDS - SHINGLE_WORDS + 1
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_AT_ONCE = 1 << 16
_SEEDS = np.array([xxhash.xxh3_64_intdigest(str(i)) | 1 for i in range(BANDS * ROWS)], dtype=np.uint64)


def shingle_hashes(text: str | None) -> np.ndarray:
    """A hash for every five-word shingle of a text, in order; none for a NULL text or fewer words."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    hashes = np.zeros(n, dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        hashes = (hashes ^ words[i : i + n]) * _FACTOR
        hashes ^= hashes >> np.uint64(29)
    return hashes


def passage_starts(hashes: np.ndarray) -> np.ndarray:
    """Places of the smallest hash among every ``SPACING`` neighbours that have a whole passage after them.

    A text of ``PASSAGE_WORDS`` words or more has at least one.
    """
    if len(hashes) < _SHINGLES:
        return np.empty(0, dtype=np.int64)
    hashes = hashes[: len(hashes) - _SHINGLES + 1]
    width = min(SPACING, len(hashes))
    found = []
    for start in range(0, len(hashes) - width + 1, _AT_ONCE):
        views = np.lib.stride_tricks.sliding_window_view(hashes[start : start + _AT_ONCE + width - 1], width)
        found.append(np.unique(start + np.arange(len(views)) + views.argmin(axis=1)))
    starts = np.unique(np.concatenate(found))
    # Text that repeats itself has the same smallest hash again and again; the first is enough.
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (hashes[starts[1:]] != hashes[starts[:-1]]) | (np.diff(starts) >= SPACING)
    return starts[new]


def paragraphs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of every line that is as long as a passage."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    sizes = np.array([len(line.split()) for line in lines], dtype=np.int64)
    long = sizes >= PASSAGE_WORDS
    return (np.cumsum(sizes) - sizes)[long], sizes[long]


def band_keys(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row per paragraph with a key for each band of its MinHash signature."""
    keys = np.zeros((len(starts), BANDS), dtype=np.uint64)
    if len(starts):
        bounds = np.stack([starts, starts + sizes - SHINGLE_WORDS + 1], axis=1).ravel()
        # The last paragraph may end with the text, and a bound must lie inside.
        padded = np.append(hashes, np.uint64(0))
        for i, seed in enumerate(_SEEDS):
            lowest = np.minimum.reduceat((padded ^ seed) * seed, bounds)[::2]
            band = keys[:, i // ROWS]
            band[:] = (band ^ lowest ^ np.uint64(i)) * _FACTOR
            band ^= band >> np.uint64(29)
    return keys


def _cut_text(doc_id: int, text: str | None) -> tuple[np.ndarray, ...]:
    hashes = shingle_hashes(text)
    starts = passage_starts(hashes)
    content = np.zeros(len(starts), dtype=np.uint64)
    for i in range(_SHINGLES if len(starts) else 0):
        content = (content ^ hashes[starts + i]) * _FACTOR
        content ^= content >> np.uint64(31)
    firsts, sizes = paragraphs(text)
    ends = firsts + sizes - SHINGLE_WORDS + 1
    whole = [xxhash.xxh3_64_intdigest(hashes[a:b].tobytes()) for a, b in zip(firsts, ends, strict=True)]
    at = np.concatenate([starts, np.repeat(firsts, BANDS)])
    words = np.concatenate([np.full(len(starts), PASSAGE_WORDS), np.repeat(sizes, BANDS)])
    keys = np.concatenate([hashes[starts], band_keys(hashes, firsts, sizes).ravel()])
    content = np.concatenate([content, np.repeat(np.array(whole, dtype=np.uint64), BANDS)])
    return np.full(len(at), doc_id, dtype=np.int64), at, words, keys.view(np.int64), content.view(np.int64)


def passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, at, words, key, passage)`` of every whole text: first word, length and content hash of its pieces
    and paragraphs, in a row for each key that they collide by."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_cut_text(doc_id, text) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)]
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            if columns:
                yield pd.DataFrame(dict(zip(("doc_id", "at", "words", "key", "passage"), columns, strict=True)))

    named = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return named.mapInPandas(cut, "doc_id long, at int, words int, key long, passage long")


def _with_shingles(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``(content, shingles)`` for ``places`` (``content, doc_id, at, words``), read from one document for each."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, held = [], 0
            for text, own in zip(batch["text"], batch["places"], strict=True):
                hashes = shingle_hashes(text)
                for place in own:
                    n = place["words"] - SHINGLE_WORDS + 1
                    shingles = hashes[place["at"] : place["at"] + n]
                    if len(shingles) == n:
                        found.append((place["content"], np.unique(shingles).view(np.int64)))
                        held += n
                    if held > 16 * _AT_ONCE:
                        yield pd.DataFrame(found, columns=["content", "shingles"])
                        found, held = [], 0
            yield pd.DataFrame(found, columns=["content", "shingles"])

    by_document = places.groupBy("doc_id").agg(F.collect_list(F.struct("content", "at", "words")).alias("places"))
    # Always by shuffling, so that a small corpus and a large one run by the same plan.
    wanted = docs.select("doc_id", "text").hint("merge").join(by_document, "doc_id").select("text", "places")
    return wanted.mapInPandas(read, "content long, shingles array<long>").dropDuplicates(["content"])


def similar_passages(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """``(a, b)``: links between different passages that collide and are similar enough.

    Passages are narrow rows until it is known which of them collide; those are then read once each.
    """
    varied = shared.groupBy("key").agg(F.min("passage").alias("low"), F.max("passage").alias("high")).where("low != high")
    groups = materialize(shared.join(materialize(varied.select("key")), "key").groupBy("key", F.col("passage").alias("content")).agg(
        F.min(F.struct("doc_id", "at", "words")).alias("place")
    ))
    places = groups.groupBy("content").agg(F.min("place").alias("place"), F.min("key").alias("key"))
    shingles = materialize(_with_shingles(docs, places.select("content", "place.*")))
    return similarity_links(groups.select("key", "content"), places.select("key", "content"), shingles)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document that shares a passage with another: ``doc_id`` and its ``passages``, in order.

    A passage has its first and last word (counted from 0), its cluster, the document where the cluster comes first,
    and whether it is to be removed: everywhere but in that document. Documents that share nothing have no row, nor
    have texts that are NULL or shorter than a passage, or rows without an id. Rows with equal ids are one document.
    """
    found = materialize(passages(docs))
    shared_keys = (
        found.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low != high").select("key")
    )
    shared = materialize(found.join(materialize(shared_keys), "key"))
    stars = connected_components(similar_passages(docs, shared))
    placed = shared.join(stars, F.col("passage") == F.col("node"), "left").select(
        "doc_id", "at", "words", F.coalesce("component", "passage").alias("cluster")
    )
    placed = materialize(placed.distinct())
    clusters = materialize(
        placed.groupBy("cluster").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc != last_doc").select("cluster", "first_doc")
    )
    passage = F.struct(
        F.col("at").alias("first_word"), (F.col("at") + F.col("words") - 1).alias("last_word"), "cluster", "first_doc",
        (F.col("doc_id") != F.col("first_doc")).alias("remove"),
    )
    rows = placed.join(clusters, "cluster").groupBy("doc_id")
    return rows.agg(F.sort_array(F.collect_list(passage)).alias("passages"))


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated passages of all documents; ``first_doc`` is the smallest document that a document repeats."""
    found = repeated_passages(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.array_min("passages.first_doc").alias("first_doc"), "passages")
