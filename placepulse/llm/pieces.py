"""SentencePiece encoding and decoding with the n best segmentations.

A text is segmented so that its pieces' log probabilities add up to the most. Forward Viterbi scores give the best
way to reach every position; they are then exact heuristics for an A* search from the end of the text backwards,
which yields segmentations in order of their scores.

No piece crosses from a word into the next, so the lattice of a text falls apart at word starts. Each different word
is solved once per task, many at a time, with its best and second-best score. The n best segmentations of a text
differ from the best one only at the ``n - 1`` words that lose least, so only those are searched further.

Spaces belong to pieces and characters without a piece are spelled in bytes, so decoding gives back every text
exactly.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.sources.raw import read_table

MODEL_FILE = "piece_bpe_32k.model"
BEST = 3
# When a task remembers more words than this, it empties its memory before the next texts.
REMEMBERED_WORDS = 200_000

_SPACE = "▁"
_MARKS = re.escape(".,!?;:#$%&*|")
_TOGETHER = 4096
_CHARS_TOGETHER = 1_000_000
_LONG_WORD = 40
_SLOT_BITS = 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """Pieces with log probabilities. Plain data, so it travels to the tasks."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int]) -> None:
        """``byte_ids`` has the id of each of the 256 byte pieces; ids of empty pieces are never used."""
        self.spelled = [p.encode() for p in pieces]
        self.byte_ids = byte_ids
        for value, i in enumerate(byte_ids):
            self.spelled[i] = bytes([value])
        # The same bytes in one array, for decoding.
        self.letters = np.frombuffer(b"".join(self.spelled), dtype=np.uint8)
        self.letter_counts = np.array([len(s) for s in self.spelled], dtype=np.int64)
        self.letter_starts = np.cumsum(self.letter_counts) - self.letter_counts
        own = set(byte_ids)
        self.ids = {p: i for i, p in enumerate(pieces) if p and i not in own}
        # On a binary grid sums are exact, so segmentations that are equally good have equal scores.
        self.scores = np.round(np.array(scores) * 2**20) / 2**20
        self.longest = max(map(len, self.ids), default=1)
        self.byte_score = float(min((self.scores[i] for i in self.ids.values()), default=0.0)) - 10
        if any(re.search(r"[^ ] |\n.|.\n", p) for p in self.ids):
            raise ValueError("pieces that cross from one word into the next are not supported")
        self.word_pattern = self._word_pattern()

    def _word_pattern(self) -> str:
        """A pattern that cuts a text where no piece can cross: at word starts, and between letters and marks.

        Letters that some piece joins to a mark after them are exceptions to the second rule.
        """
        joined = {m[1] for p in self.ids for m in re.finditer(rf"([^\W\d_])(?=[{_MARKS}])", p)}
        exception = f"(?<![{re.escape(''.join(sorted(joined)))}])" if joined else ""
        return rf" *[^\W\d_]++{exception}(?=[{_MARKS} \n]|\Z)| *[^ \n]+|\n| +"

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file.

        A unigram model has log probabilities. The scores of a BPE model are only the order of its merges; as
        merges are ordered by frequency, the probabilities then follow Zipf's law.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        pieces = ["" if i in special else model.id_to_piece(i).replace(_SPACE, " ") for i in range(size)]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        scores = [model.get_score(i) for i in range(size)]
        plain = [i for i in range(size) if i not in special and not model.is_byte(i)]
        if all(scores[i] == round(scores[i]) for i in plain):
            total = np.log(sum(1 / (1 - scores[i]) for i in plain))
            scores = [float(-np.log1p(max(0.0, -s)) - total) for s in scores]
        return cls(pieces, scores, byte_ids)


class Encoder:
    """Segments texts, remembering the words it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.words = re.compile(vocabulary.word_pattern).findall
        self._forget()
        pieces = list(vocabulary.ids)
        hashes = np.array([self._hash(p) for p in pieces], dtype=np.uint64)
        if len(np.unique(hashes)) < len(hashes):
            raise ValueError("two pieces have the same hash")
        # Pieces by slot, and for each slot the place of its first piece; a slot without pieces has the place of the end.
        slots = self._slot(hashes)
        order = np.argsort(slots, kind="stable")
        self._hashes = np.append(hashes[order], np.uint64(0))
        self._ids = np.array([*(vocabulary.ids[p] for p in pieces), -1], dtype=np.int32)[np.append(order, len(order))]
        self._piece_scores = np.append(vocabulary.scores[self._ids[:-1]], -np.inf)
        self._first = np.full(1 << _SLOT_BITS, len(order), dtype=np.int32)
        used, first, sizes = np.unique(slots[order], return_index=True, return_counts=True)
        self._first[used] = first
        self._most_in_slot = int(sizes.max(initial=1))
        self._search = lru_cache(maxsize=10_000)(self._n_best_of_word)

    def _forget(self) -> None:
        # The place of each known word in the arrays below; a new word gets the next place when it is looked up. The
        # arrays say where a word's ids start in the first one, how many there are, the score of its best segmentation,
        # and how much worse the second best is.
        self.known: defaultdict[str, int] = defaultdict(count().__next__)
        self._flat = np.empty(0, dtype=np.int32)
        self._starts, self._sizes = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        self._scores, self._losses = np.empty(0), np.empty(0)

    def cut(self, text: str) -> list[str]:
        """The words of a text, with a leading space put before the first."""
        return self.words(f" {text}") if text else []

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for c in piece:
            value = (value * int(_FACTOR) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
        return value

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * _FACTOR) >> np.uint64(64 - _SLOT_BITS)

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the pieces with these hashes; -1 and minus infinity where there is none."""
        ids, scores = np.full(hashes.shape, -1, dtype=np.int32), np.full(hashes.shape, -np.inf)
        first = self._first[self._slot(hashes)].ravel()
        places = np.flatnonzero(first < len(self._hashes) - 1)
        at, wanted = first[places], hashes.ravel()[places]
        for _ in range(self._most_in_slot):
            same = self._hashes[at] == wanted
            ids.ravel()[places[same]] = self._ids[at[same]]
            scores.ravel()[places[same]] = self._piece_scores[at[same]]
            places, at, wanted = places[~same], np.minimum(at[~same] + 1, len(self._hashes) - 1), wanted[~same]
        return ids, scores

    def learn(self, words: Iterable[str]) -> np.ndarray:
        """The places of words. Those that aren't known yet are solved, many at a time."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        before = len(self.known)
        places = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64)
        new = list(islice(reversed(self.known), len(self.known) - before))[::-1]
        if new:
            lengths = np.fromiter(map(len, new), dtype=np.int64, count=len(new))
            order = np.argsort(lengths, kind="stable")
            by_length = [new[i] for i in order.tolist()]
            short = int((lengths <= _LONG_WORD).sum())
            solved = [self._solve(by_length[i : min(i + _TOGETHER, short)]) for i in range(0, short, _TOGETHER)]
            solved += map(self._solve_long, by_length[short:])
            ids, sizes, scores, losses = map(np.concatenate, zip(*solved, strict=True))
            starts = len(self._flat) + np.cumsum(sizes) - sizes
            back = np.argsort(order)
            self._flat = np.concatenate([self._flat, ids])
            self._starts = np.concatenate([self._starts, starts[back]])
            self._sizes = np.concatenate([self._sizes, sizes[back]])
            self._scores = np.concatenate([self._scores, scores[back]])
            self._losses = np.concatenate([self._losses, losses[back]])
        return places

    def _joined(self, places: np.ndarray) -> np.ndarray:
        """The ids of several words, one after the other."""
        return _joined_parts(self._flat, self._starts[places], self._sizes[places])

    def _solve_long(self, word: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The same as ``_solve`` for one word."""
        found = self._n_best_of_word(word, 2)
        loss = found[0][0] - found[1][0] if len(found) > 1 else np.inf
        ids = np.array(found[0][1], dtype=np.int32)
        return ids, np.array([len(ids)]), np.array([found[0][0]]), np.array([loss])

    def _solve(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The best segmentations of many words at once: all ids, how many each word has, its score, and how much worse
        the second best is.
        """
        count, length = len(words), max(map(len, words))
        sizes = np.array([len(w) for w in words])
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        by_word = np.zeros((count, length), dtype=np.uint64)
        by_word[np.arange(length) < sizes[:, None]] = letters.astype(np.uint64) + np.uint64(1)
        # One row per position from here on, so that every step runs over all words at once.
        codes = np.ascontiguousarray(by_word.T)
        first = np.full((length + 1, count), -np.inf)
        second = np.full((length + 1, count), -np.inf)
        first[0] = 0
        step = np.zeros((length + 1, count), dtype=np.int32)
        piece = np.full((length + 1, count), -1, dtype=np.int32)
        tables = []
        rolled = np.zeros((length, count), dtype=np.uint64)
        for n in range(1, min(length, self.vocabulary.longest) + 1):
            rolled = rolled[: length - n + 1] * _FACTOR + codes[n - 1 :]
            ids, scores = self._look_up(rolled)
            if n == 1:
                width = 1 + (codes > 0x80).astype(int) + (codes > 0x800) + (codes > 0x10000)
                scores = np.where(ids >= 0, scores, self.vocabulary.byte_score * width)
            tables.append((ids, scores))
        for end in range(1, length + 1):
            best, other = first[end], second[end]
            for n, (ids, scores) in enumerate(tables[:end], 1):
                start = end - n
                a = first[start] + scores[start]
                np.maximum(other, np.minimum(a, best), out=other)
                np.maximum(other, second[start] + scores[start], out=other)
                better = a > best
                np.copyto(best, a, where=better)
                np.copyto(step[end], n, where=better)
                np.copyto(piece[end], ids[start], where=better)
        columns = np.arange(count)
        top, next_top = first[sizes, columns], second[sizes, columns]
        losses = np.where(np.isfinite(next_top), top - next_top, np.inf)
        return *self._walk_back(words, sizes, step, piece), top, losses

    def _walk_back(
        self, words: list[str], sizes: np.ndarray, step: np.ndarray, piece: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        columns, at = np.arange(len(words)), sizes.copy()
        taken = []
        while (at > 0).any():
            taken.append(np.where(at > 0, piece[at, columns], -2))
            at = at - step[at, columns]
        ids = np.stack(taken[::-1], axis=1)
        used = ids != -2
        found, counts = ids[used], used.sum(axis=1)
        spelled = {i: self._spell(words[i], ids[i][used[i]]) for i in np.nonzero((ids == -1).any(axis=1))[0].tolist()}
        if spelled:
            found = self._with_changes(found, np.cumsum(counts), spelled)
            counts[list(spelled)] = [len(i) for i in spelled.values()]
        return found, counts

    def _spell(self, word: str, ids: np.ndarray) -> list[int]:
        """Replace characters without a piece (-1) by their bytes."""
        out, at = [], 0
        for i in ids.tolist():
            if i >= 0:
                out.append(i)
                at += len(self.vocabulary.spelled[i].decode())
            else:
                out.extend(self.vocabulary.byte_ids[b] for b in word[at].encode("utf-8", "surrogatepass"))
                at += 1
        return out

    def _arcs(self, word: str, end: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """Pieces that end at a position: where they start, their score and their ids."""
        for start in range(max(0, end - self.vocabulary.longest), end):
            i = self.vocabulary.ids.get(word[start:end])
            if i is not None:
                yield start, float(self.vocabulary.scores[i]), (i,)
            elif start == end - 1:
                data = word[start].encode("utf-8", "surrogatepass")
                yield start, self.vocabulary.byte_score * len(data), tuple(self.vocabulary.byte_ids[b] for b in data)

    def _n_best_of_word(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations by backward A* search, best first."""
        forward, arcs = [0.0], [()]
        for end in range(1, len(word) + 1):
            arcs.append(tuple(self._arcs(word, end)))
            forward.append(max(forward[start] + score for start, score, _ in arcs[end]))
        queue, found, pushed = [(-forward[-1], 0, len(word), 0.0, None)], [], 0
        while queue and len(found) < n:
            _, _, at, behind, path = heapq.heappop(queue)
            if at == 0:
                ids: list[int] = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((behind, tuple(ids)))
                continue
            for start, score, ids_here in arcs[at]:
                pushed += 1
                total = behind + score
                heapq.heappush(queue, (-(total + forward[start]), -pushed, start, total, (ids_here, path)))
        return found

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of the best segmentation."""
        return self._joined(self.learn(self.cut(text)))

    def n_best(self, text: str, n: int = BEST) -> list[tuple[float, dict[int, tuple[int, ...]]]]:
        """The ``n`` best segmentations: score, and the ids of the words (by place) that differ from the best."""
        words = self.cut(text)
        return self._ways(words, self.learn(words), n)

    def encode_all(self, texts: Iterable[str | None], n: int) -> Iterator[list[tuple]]:
        """Each text's piece ids, the scores of its ``n`` best segmentations, and the ids of all but the first of these.

        All three are None for a text that is None.

        New words of many texts are solved together. The results come in lists of bounded size.
        """
        waiting, size = [], 0
        for text in texts:
            waiting.append(None if text is None else self.cut(text))
            size += len(text or "")
            if size >= _CHARS_TOGETHER:
                yield list(self._encode_waiting(waiting, n))
                waiting, size = [], 0
        if waiting:
            yield list(self._encode_waiting(waiting, n))

    def _encode_waiting(
        self, waiting: list[list[str] | None], n: int
    ) -> Iterator[tuple[np.ndarray | None, list[float] | None, list[np.ndarray] | None]]:
        known, at = self.learn(chain.from_iterable(words for words in waiting if words)), 0
        for words in waiting:
            if words is None:
                yield None, None, None
            else:
                places = known[at : at + len(words)]
                at += len(words)
                best, ways = self._joined(places), self._ways(words, places, n)
                ends = np.cumsum(self._sizes[places])
                yield best, [score for score, _ in ways], [self._with_changes(best, ends, changed) for _, changed in ways[1:]]

    @staticmethod
    def _with_changes(best: np.ndarray, ends: np.ndarray, changed: dict[int, Sequence[int]]) -> np.ndarray:
        """The ids of a segmentation that differs from the best in some words. ``ends`` says where each word's ids end."""
        parts, at = [], 0
        for place, ids in sorted(changed.items()):
            parts += [best[at : ends[place - 1] if place else 0], np.array(ids, dtype=np.int32)]
            at = ends[place]
        return np.concatenate([*parts, best[at:]])

    def _ways(
        self, words: list[str], known: np.ndarray, n: int
    ) -> list[tuple[float, dict[int, tuple[int, ...]]]]:
        total, losses = float(self._scores[known].sum()), self._losses[known]
        places = np.argsort(losses, kind="stable")[: n - 1] if len(words) < n else np.argpartition(losses, n - 2)[: n - 1]
        ways: list[tuple[float, dict[int, tuple[int, ...]]]] = [(0.0, {})]
        for place in sorted(places.tolist()) if n > 1 else []:
            options = self._search(words[place], n)
            # Of equally good segmentations the search may have another one first.
            best = tuple(self._joined(known[place : place + 1]).tolist())
            others = [(options[0][0] - score, {place: ids}) for score, ids in options if ids != best][: n - 1]
            ways = sorted(
                ((loss + more, changed | change) for loss, changed in ways for more, change in [(0.0, {}), *others]),
                key=lambda way: way[0],
            )[:n]
        return [(total - loss, changed) for loss, changed in ways]


def _joined_parts(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Parts of ``values``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def decode(ids: np.ndarray | list[int], vocabulary: Vocabulary) -> str:
    """The text that was encoded."""
    ids = np.asarray(ids, dtype=np.int64)
    data = _joined_parts(vocabulary.letters, vocabulary.letter_starts[ids], vocabulary.letter_counts[ids])
    return data.tobytes().decode("utf-8", "surrogatepass")[1:]


def default_model_path() -> str:
    """The model file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, n: int = BEST, text_col: str = "text", decoded: str = "decoded"
) -> DataFrame:
    """``docs`` with ``piece_ids`` of the best segmentation, ``best_scores`` of the ``n`` best, ``next_piece_ids`` of the
    others of these in the same order, and the text decoded from the best one's ids in column ``decoded``.

    NULL texts have NULL in all four. An empty text has no pieces, the one score 0 and no other segmentation. Columns of
    ``docs`` that already have one of the names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    types = {
        "piece_ids": pa.list_(pa.int32()),
        "best_scores": pa.list_(pa.float64()),
        "next_piece_ids": pa.list_(pa.list_(pa.int32())),
        "decoded": pa.string(),
    }
    names = list(types)

    # Arrow takes the arrays of ids as they are; by way of pandas every single id would become a Python object.
    @F.arrow_udf("piece_ids array<int>, best_scores array<double>, next_piece_ids array<array<int>>, decoded string")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for batch in texts:
            for rows in encoder.encode_all(batch.to_pylist(), n):
                found = [(i, s, others, None if i is None else decode(i, shared.value)) for i, s, others in rows]
                columns = zip(zip(*found, strict=True), types.values(), strict=True)
                yield pa.StructArray.from_arrays([pa.array(values, kind) for values, kind in columns], names)

    own = {*names[:3], decoded.lower()}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in own]
    found = docs.select(*kept, encoded(F.col(text_col)).alias("_pieces"))
    return found.select(*kept, *(f"_pieces.{c}" for c in names[:3]), F.col("_pieces.decoded").alias(decoded))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary, name: str = "text") -> DataFrame:
    """``encoded`` with the text of its ``piece_ids`` in column ``name``, in place of one already there."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decoded(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in ids:
            yield pd.Series([None if i is None else decode(i, shared.value) for i in batch], dtype=object)

    return encoded.withColumn(name, decoded("piece_ids"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids and scores of every document's best segmentations, and whether decoding gave its text back."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    vocabulary = Vocabulary.read(default_model_path())
    found = encode_documents(docs.select("doc_id", "text", F.col("text").alias("original")), vocabulary)
    return found.select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "best_scores", "next_piece_ids",
        F.col("decoded").eqNullSafe(F.col("original")).alias("exact"),
    )
