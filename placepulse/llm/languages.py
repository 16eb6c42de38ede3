"""Language identification by nearest centroids of TF-IDF character n-grams.

A text becomes a vector of its character 1- to 3-grams, hashed to ``DIMENSIONS`` and weighted by how rare each
n-gram is among the training documents. Every language is described by several centroids, found by clustering a
sample of its documents, because one language holds several kinds of text. A document gets the language of the
centroid with the largest cosine; one that is far from all centroids can be rejected.

Inverse document frequencies count every training document. Only the clustering uses a sample, of about
``SAMPLE_PER_LANGUAGE`` documents for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.sources.raw import read_table
from placepulse.sources.scratch import materialize

DIMENSIONS = 4096
CENTROIDS = 3
SAMPLE_PER_LANGUAGE = 600
# A text with at least MIN_NGRAMS different n-grams is in no known language if its best cosine is lower than
# MIN_COSINE. Shorter texts are too thin to be judged by their distance and are never rejected for it.
MIN_COSINE = 0.2
MIN_NGRAMS = 100
UNKNOWN = "und"

_FOUND = ("lang_pred", "score", "accepted")
_CHARS_AT_ONCE = 1 << 18
_MIX = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


def ngram_counts(text: str | None, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Hashed counts of a text's 1-, 2- and 3-grams of letters; all zero for a text without letters.

    Case is ignored and everything that isn't a letter counts as one kind of gap.
    """
    counts = np.zeros(dimensions)
    text = text or ""
    for start in range(0, len(text), _CHARS_AT_ONCE):
        # Two characters more, for the n-grams that reach into the next piece.
        piece = text[start : start + _CHARS_AT_ONCE + 2].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        letter = _LETTER[np.minimum(codes, len(_LETTER) - 1)]
        codes = np.where(letter, codes, 32).astype(np.uint32)
        one = codes * _MIX[0]
        two = (one[:-1] ^ (codes[1:] * _MIX[1])) * _MIX[2]
        three = (two[:-1] ^ (codes[2:] * _MIX[0])) * _MIX[1]
        own = min(_CHARS_AT_ONCE, len(codes))
        for grams, real in (
            (one, letter),
            (two, letter[:-1] | letter[1:]),
            (three, letter[:-2] | letter[1:-1] | letter[2:]),
        ):
            kept = grams[:own][real[:own]]
            counts += np.bincount((kept >> np.uint32(16)) % dimensions, minlength=dimensions)
    return counts


def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x40000)] + [False])


_LETTER = _letters()


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the hashed n-grams, and unit centroids with the language of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """The language of the nearest centroid, the cosine to it, and whether that is near enough to accept.

        A text without letters is ``und`` with cosine 0 and not accepted.
        """
        counts = ngram_counts(text, len(self.idf))
        if not counts.any() or not self.languages:
            return UNKNOWN, 0.0, False
        cosines = self.centroids @ unit_vector(counts, self.idf)
        best = int(np.argmax(cosines))
        accepted = cosines[best] >= MIN_COSINE or np.count_nonzero(counts) < MIN_NGRAMS
        return self.languages[best], float(min(1.0, max(0.0, cosines[best]))), bool(accepted)


def unit_vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Damped counts times inverse document frequency, scaled to length 1."""
    vector = np.log1p(counts) * idf
    return vector / (np.linalg.norm(vector) or 1.0)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """``k`` unit centroids of unit vectors by spherical k-means, started from vectors far from each other."""
    centroids = [vectors.mean(axis=0)]
    while len(centroids) < min(k, len(vectors)):
        centroids.append(vectors[np.argmin((vectors @ np.array(centroids).T).max(axis=1))])
    means = np.array(centroids)
    for _ in range(rounds):
        nearest = np.argmax(vectors @ means.T, axis=1)
        means = np.array([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else m for i, m in enumerate(means)])
        means /= np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)
    return means


def train(
    labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS
) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``); rows without a language are ignored.

    The sample is chosen by a hash of the document id, so the same rows give the same model.
    """
    labelled = labelled.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel(np.ones(DIMENSIONS), np.zeros((0, DIMENSIONS)), [])
    chance = F.lit(0.0)
    for lang, n in sizes.items():
        chance = F.when(F.col("lang") == lang, F.lit(min(1.0, sample_per_language / n))).otherwise(chance)
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < chance * (1 << 20)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        documents, frequency = 0, np.zeros(DIMENSIONS)
        for batch in batches:
            for text, lang, in_sample in zip(batch["text"], batch["lang"], batch["drawn"], strict=True):
                counts = ngram_counts(text)
                documents += 1
                frequency += counts > 0
                if in_sample and counts.any():
                    yield pd.DataFrame({"lang": [lang], "documents": [0], "counts": [counts]})
        yield pd.DataFrame({"lang": [None], "documents": [documents], "counts": [frequency]})

    counted = materialize(
        labelled.select("text", "lang", drawn.alias("drawn")).mapInPandas(
            count, "lang string, documents long, counts array<double>"
        )
    )
    whole = counted.where(F.col("lang").isNull())
    documents = whole.agg(F.sum("documents")).first()[0]
    frequency = np.zeros(DIMENSIONS)
    for row in whole.select(F.posexplode("counts")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        frequency[row["pos"]] = row["n"]
    sample: dict[str, list[np.ndarray]] = {}
    for row in counted.where(F.col("lang").isNotNull()).toLocalIterator():
        sample.setdefault(row["lang"], []).append(np.array(row["counts"], dtype="f4"))
    idf = np.log((1 + documents) / (1 + frequency)) + 0.05
    means, languages = [], []
    for lang in sorted(sample):
        found = _cluster(np.array([unit_vector(c, idf) for c in sample[lang]]), centroids)
        means.extend(found)
        languages.extend([lang] * len(found))
    return LanguageModel(idf, np.array(means).reshape(-1, DIMENSIONS), languages)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the cosine to the nearest centroid) and ``accepted`` for its text.

    A text that is NULL, empty or has no letter is ``und`` with score 0 and not accepted. Texts are read to their
    end. Columns of ``docs`` that already have one of these names are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def nearest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.nearest(t) for t in batch], columns=list(_FOUND))

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in _FOUND]
    return docs.select(*kept, nearest(F.col(text_col)).alias("_nearest")).select(*kept, "_nearest.*")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that no language's centroids are near to, columns unchanged.

    The languages are learned from the documents' own ``lang`` labels.
    """
    model = train(docs)
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), "text")
    return identify(whole, model).where("accepted").select("document.*")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that aren't held out."""
    docs = read_table(spark, source_dir, "documents")
    model = train(docs.where(~held_out()))
    found = identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
