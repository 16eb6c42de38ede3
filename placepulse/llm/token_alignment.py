"""Aligning the tokens of two tokenizers, and what tokens of one usually stand for those of the other.

Both tokenizers cut the same text. Wherever a token of each ends at the same byte, the text is cut into groups; every
token in a group is linked with every token of the other tokenizer there.

Where a token of the byte-level tokenizer ends is read from its character offsets, as long as it ends with a character.
Tokens that hold only part of a character are placed by their decoded bytes, and so are all pieces, whose byte-fallback
tokens have no place among the characters.

No token of either crosses a single space between two words, so a word has the same groups wherever it stands. New words
of many texts are aligned together, and a task remembers them.

Documents are handled in blocks. A block knows its own different token pairs and looks up how many documents of the corpus
hold them, so pairs never travel once for each document.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from placepulse.sources.raw import read_table
from placepulse.sources.scratch import materialize

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# A block of documents is closed when it has so many different pairs, counted for each document.
BLOCK_PAIRS = 500_000
# Words that a task remembers at most, and their links; the memory is emptied when it is full.
REMEMBERED_WORDS = 300_000
REMEMBERED_LINKS = 4_000_000
# Groups with more links are counted by their different ids.
_LARGE_GROUP = 1 << 12

# Words of fewer bytes are aligned together; their groups are never large.
_LONG_WORD = 64
_WORDS_TOGETHER = 1024
_CHARS_TOGETHER = 1_000_000

_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
# Cuts a text before every single space between two words.
_WORDS = re.compile(r" \S++(?= \S)|(?s:.+?\S(?= \S)|.+)")
_JOINABLE = re.compile(r" \S(?s:.*\S)?\Z").match
# Rows of documents have no ``pair``; one more row for each block has its different pairs alone.
_ROWS = (
    "block long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, at array<int>, "
    "times array<long>, pair array<long>, holders array<int>"
)


class TokenizerFiles(NamedTuple):
    """The contents of the two tokenizers' files, which travel to the tasks."""

    byte_tokenizer: str
    piece_model: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> TokenizerFiles:
        """Read both files from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, BYTE_TOKENIZER_FILE), encoding="utf-8") as a, open(
            os.path.join(folder, PIECE_MODEL_FILE), "rb"
        ) as b:
            return cls(a.read(), b.read())


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves, then others."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Alignment(NamedTuple):
    """The tokens of one text, with the number of each token's group."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    # The byte after each group.
    cuts: np.ndarray


NO_TOKENS = Alignment(*(np.empty(0, dtype=np.int64) for _ in range(5)))


class Aligner:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, files: TokenizerFiles) -> None:
        self.a = Tokenizer.from_str(files.byte_tokenizer)
        # The strings of special tokens are ordinary text.
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.piece_model)
        letters = _byte_letters()
        spelled = {i: bytes(letters.get(c, 0) for c in token) for token, i in self.a.get_vocab().items()}
        self.a_bytes = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^\u2581]\u2581", piece) for piece in pieces):
            raise ValueError("pieces that cross from one word into the next are not supported")
        self.b_bytes = [self._piece_bytes(piece) for piece in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in known]) for known in (self.a_bytes, self.b_bytes))
        largest = max(len(self.a_bytes), len(self.b_bytes))
        # Every id as text with what may follow it: another id of its side, the other side, the next group, the next word.
        self.written = [f"{i}{mark}" for mark in ",|;\n" for i in range(largest)]

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = _BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("\u2581", " ").encode()

    def align(self, text: str | None) -> Alignment:
        """Tokens and groups of a text with a space before it.

        There are none for a text that is NULL or empty, or that either tokenizer's tokens don't spell exactly.
        """
        if not text:
            return NO_TOKENS
        spaced = " " + text
        plain = spaced.encode()
        encoded, b_ids = self.a.encode(spaced, add_special_tokens=False), self.b.encode(text)
        a_ids = encoded.ids
        if b"".join(map(self.a_bytes.__getitem__, a_ids)) != plain or b"".join(map(self.b_bytes.__getitem__, b_ids)) != plain:
            return NO_TOKENS
        a_ids, b_ids = np.array(a_ids, dtype=np.int64), np.array(b_ids, dtype=np.int64)
        spans = np.fromiter(chain.from_iterable(encoded.offsets), dtype=np.int64, count=2 * len(a_ids)).reshape(-1, 2)
        # A token ends with a character unless the next one starts inside the same character.
        whole = np.append(spans[1:, 0] >= spans[:-1, 1], True)
        a_ends = np.where(whole, _bytes_before(spaced, plain)[spans[:, 1]], np.cumsum(self.a_sizes[a_ids]))
        b_ends = np.cumsum(self.b_sizes[b_ids])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        return Alignment(a_ids, b_ids, np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends), cuts)

    def write(self, found: Alignment, last_groups: np.ndarray) -> list[str]:
        """The groups of each word as text: ``a1,a2|b1;a3|b2,b3``. ``last_groups`` has the last group of every word."""
        side = np.concatenate([2 * found.a_group, 2 * found.b_group + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        last = np.append(side[1:] != side[:-1], True)
        closing = np.full(2 * len(found.cuts), 1)
        closing[1::2] = 2
        closing[2 * last_groups + 1] = 3
        ids = np.concatenate([found.a_ids, found.b_ids])[order] + np.where(last, closing[side], 0) * (len(self.written) // 4)
        return "".join(map(self.written.__getitem__, ids.tolist())).split("\n")[:-1]


def _bytes_before(text: str, plain: bytes) -> np.ndarray:
    """How many bytes stand before each character of a text, and at its end."""
    if len(text) == len(plain):
        return np.arange(len(text) + 1)
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    return np.concatenate([[0], np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))])


def links(found: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of linked ids, as the first id shifted by 32 bits with the second, and how many links each stands for.

    They are in the order of the first tokens, except for those of large groups, which come last.
    """
    n = len(found.cuts)
    a_sizes, b_sizes = np.bincount(found.a_group, minlength=n), np.bincount(found.b_group, minlength=n)
    large = a_sizes * b_sizes > _LARGE_GROUP
    reach = np.where(large, 0, b_sizes)[found.a_group]
    first = (np.cumsum(b_sizes) - b_sizes)[found.a_group]
    other = np.repeat(first - (np.cumsum(reach) - reach), reach) + np.arange(reach.sum())
    pairs = [np.repeat(found.a_ids, reach) << 32 | found.b_ids[other]]
    times = [np.ones(len(pairs[0]), dtype=np.int64)]
    for group in np.flatnonzero(large):
        (a, a_times), (b, b_times) = (
            np.unique(ids[groups == group], return_counts=True)
            for ids, groups in ((found.a_ids, found.a_group), (found.b_ids, found.b_group))
        )
        pairs.append((a[:, None] << 32 | b).ravel())
        times.append((a_times[:, None] * b_times).ravel())
    return np.concatenate(pairs), np.concatenate(times)


class AlignedText(NamedTuple):
    """Numbers of tokens, groups and links of a text, its groups as text, and its different pairs with their links."""

    counts: np.ndarray
    groups: str
    pairs: np.ndarray
    times: np.ndarray


class WordAligner:
    """Aligns texts word by word, remembering the words it has met."""

    def __init__(self, aligner: Aligner) -> None:
        self.aligner = aligner
        self._forget()

    def _forget(self) -> None:
        # For each known word its place in the lists below. A word that isn't spelled exactly has no groups.
        self.known: dict[str, int] = {}
        self._groups: list[str] = []
        self._counts = np.empty((0, 4), dtype=np.int64)
        self._bounds = np.zeros(1, dtype=np.int64)
        self._pairs, self._times = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def learn(self, words: set[str]) -> None:
        """Align words that aren't known yet."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS or len(self._pairs) > REMEMBERED_LINKS:
            self._forget()
            new = list(words)
        # White space at an end would change the tokens of the word beside it.
        short = [w for w in new if len(w.encode()) < _LONG_WORD and _JOINABLE(w)]
        others = set(new).difference(short)
        together = [short[i : i + _WORDS_TOGETHER] for i in range(0, len(short), _WORDS_TOGETHER)] + [[w] for w in others]
        solved = [part for words_here in together for part in self._solve(words_here)]
        if solved:
            words_found, groups, counts, held, pairs, times = zip(*solved, strict=True)
            self.known.update(zip(chain.from_iterable(words_found), range(len(self.known), len(self.known) + len(new)), strict=True))
            self._groups.extend(chain.from_iterable(groups))
            self._counts = np.concatenate([self._counts, *counts])
            self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(np.concatenate(held))])
            self._pairs, self._times = np.concatenate([self._pairs, *pairs]), np.concatenate([self._times, *times])

    def _solve(self, words: list[str]) -> Iterator[tuple]:
        """The words with their groups as text, counts, numbers of pairs, and the pairs and links one after the other."""
        found = self.aligner.align("".join(words)[1:])
        if not len(found.cuts):
            if len(words) > 1:
                yield from self._solve(words[: len(words) // 2])
                yield from self._solve(words[len(words) // 2 :])
            else:
                yield words, [""], np.zeros((1, 4), dtype=np.int64), [0], found.a_ids, found.b_ids
            return
        ends = np.cumsum([len(w.encode()) for w in words])
        last = np.searchsorted(found.cuts, ends)
        word = np.searchsorted(last, np.arange(len(found.cuts)))
        a_sizes, b_sizes = np.bincount(found.a_group), np.bincount(found.b_group)
        starts = np.concatenate([[0], last[:-1] + 1])
        per_group = np.stack([a_sizes, b_sizes, np.ones(len(word), dtype=np.int64), a_sizes * b_sizes], axis=1)
        counts = np.add.reduceat(per_group, starts, axis=0)
        pairs, times = links(found)
        if len(words) == 1:
            pairs, times = _summed(pairs, times)
        yield words, self.aligner.write(found, last), counts, counts[:, 3] if len(words) > 1 else [len(pairs)], pairs, times

    def _text(self, words: list[str]) -> AlignedText:
        places = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        counts = self._counts[places]
        if not len(words) or not counts[:, 2].all():
            return AlignedText(np.zeros(4, dtype=np.int64), "", self._pairs[:0], self._times[:0])
        sizes = self._bounds[places + 1] - self._bounds[places]
        at = np.repeat(self._bounds[places] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        groups = ";".join(map(self._groups.__getitem__, places.tolist()))
        return AlignedText(counts.sum(axis=0), groups, *_summed(self._pairs[at], self._times[at]))

    def align_all(self, texts: Iterable[str | None]) -> Iterator[AlignedText]:
        """Every text in order. There are no tokens in one that is NULL or empty, or that tokens don't spell exactly."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(_WORDS.findall(f" {text}") if text else [])
            size += len(text or "")
            if size >= _CHARS_TOGETHER:
                yield from self._align_waiting(waiting)
                waiting, size = [], 0
        yield from self._align_waiting(waiting)

    def _align_waiting(self, waiting: list[list[str]]) -> Iterator[AlignedText]:
        self.learn(set(chain.from_iterable(waiting)))
        yield from map(self._text, waiting)


@lru_cache(maxsize=1)
def _aligner(files: TokenizerFiles) -> WordAligner:
    return WordAligner(Aligner(files))


def align_text(text: str | None, files: TokenizerFiles) -> list[tuple[list[int], list[int]]]:
    """The groups of a text in order: ids of the byte-level tokenizer with ids of the piece tokenizer."""
    (found,) = _aligner(files).align_all([text])
    groups = [group.split("|") for group in found.groups.split(";")] if found.groups else []
    return [tuple([int(i) for i in side.split(",")] for side in group) for group in groups]


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different ``keys`` in order, each with the sum of its ``values``."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, dtype=np.int64)
    return keys[first], np.add.reduceat(values, first) if len(keys) else values


def _closed_block(name: int, documents: list[tuple]) -> Iterator[pd.DataFrame]:
    """The rows of one block of documents: ``(doc_id, counts, digest, pairs, times)`` each."""
    doc_ids, counts, digests, pairs, times = zip(*documents, strict=True)
    different, at = np.unique(np.concatenate(pairs), return_inverse=True)
    numbers = dict(zip(("n_a", "n_b", "n_groups", "n_links"), np.array(counts).T, strict=True))
    yield pd.DataFrame({
        "block": name, "doc_id": pd.Series(doc_ids, dtype="object"), **numbers, "groups_sha256": digests,
        "at": np.split(at.astype(np.int32), np.cumsum([len(p) for p in pairs])[:-1]), "times": times, "pair": None, "holders": None,
    })
    holders = np.bincount(at, minlength=len(different)).astype(np.int32)
    yield pd.DataFrame({
        "block": [name], "doc_id": None, **dict.fromkeys(numbers), "groups_sha256": None, "at": None, "times": None,
        "pair": [different], "holders": [holders],
    })


def aligned_blocks(docs: DataFrame, files: TokenizerFiles, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """One row per document, and one per block of documents.

    A block's row has its different pairs in ``pair``, and in ``holders`` how many of its documents have them. A document's
    row has its numbers of tokens, groups and links, the digest of its groups, and in ``at`` the places of its pairs among
    those of the block, with their numbers of links in ``times``.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(files)
        documents, held, first = [], 0, 0
        for batch in batches:
            for name, doc_id, found in zip(batch["name"], batch["doc_id"], aligner.align_all(batch["text"]), strict=True):
                first = first if documents else name
                digest = hashlib.sha256(found.groups.encode()).hexdigest() if found.groups else ""
                documents.append((None if pd.isna(doc_id) else doc_id, found.counts, digest, found.pairs, found.times))
                held += len(found.pairs) + 1
                if held >= block_pairs:
                    yield from _closed_block(first, documents)
                    documents, held = [], 0
        if documents:
            yield from _closed_block(first, documents)

    # A block is named by its first row's number, the same whenever a task runs again.
    numbered = docs.select(F.monotonically_increasing_id().alias("name"), "doc_id", "text")
    return numbered.mapInPandas(align, _ROWS.format(kind=docs.schema["doc_id"].dataType.simpleString()))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``(pair, documents, best)``: how many documents hold each pair, and whether no other pair of its first id has more.

    A pair is the first tokenizer's id, shifted by 32 bits, with the second one's.
    """
    counted = materialize(
        blocks.select(F.explode(F.arrays_zip("pair", "holders")).alias("p")).groupBy("p.pair").agg(F.sum("p.holders").alias("documents"))
    )
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counted.withColumn("best", F.col("documents") == highest)


def align_documents(docs: DataFrame, files: TokenizerFiles, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    The corpus-wide count of a token pair is the number of documents that hold it linked. ``n_best`` counts the links
    whose pair has the highest count of all pairs of its first token, ``count_sum`` adds up the counts of all links. A
    text that is NULL or empty, or that either tokenizer's tokens don't spell exactly, has no tokens: zeros and an empty
    digest. Repeated rows count as documents of their own; an empty table gives an empty result.
    """
    rows = materialize(aligned_blocks(docs, files, block_pairs))
    blocks = rows.where("pair IS NOT NULL").select("block", "pair", "holders")
    asked = blocks.select(F.col("block").alias("asking"), F.posexplode("pair").alias("place", "pair"))
    answers = asked.join(pair_counts(blocks), "pair").select("asking", "place", "documents", "best")

    def add_up(held: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        per_pair = np.zeros((2, len(answers)), dtype=np.int64)
        per_pair[:, answers["place"]] = answers["best"], answers["documents"]
        at, times = (np.concatenate([*held[c], []]).astype(np.int64) for c in ("at", "times"))
        sums = np.concatenate([np.zeros((2, 1), dtype=np.int64), np.cumsum(per_pair[:, at] * times, axis=1)], axis=1)
        ends = np.cumsum(held["at"].map(len).to_numpy())
        held["n_best"], held["count_sum"] = sums[:, ends] - sums[:, np.concatenate([[0], ends[:-1]])]
        return held[columns]

    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    # One block at a time is in memory, however many there are.
    return rows.where("pair IS NULL").drop("pair", "holders").groupBy("block").cogroup(answers.groupBy("asking")).applyInPandas(
        add_up,
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the piece tokenizer line up in every document."""
    return align_documents(read_table(spark, source_dir, "documents"), TokenizerFiles.read())
