"""Text fingerprints from prefix polynomial hashes.

For a text ``c[0] c[1] ...`` the prefix array holds ``c[0] + c[1] * B + c[2] * B^2 + ...`` up to every position,
modulo a prime. The hash of any span is a difference of two entries, so two spans are compared in constant time,
and the longest common extension of two places is found by binary search. Two primes together make chance
collisions negligible.

A document's fingerprint keeps the hash of the whole text, and short hashes of its first and last ``k`` characters
for ``k`` growing by steps of about a tenth. Two fingerprints then tell how much of their texts agrees at both
ends, without the texts. For what agrees between changes, it also keeps the smallest hashes among all spans of
``SPAN`` characters: the share of them that two texts have in common estimates how many spans they share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PRIMES = (2147483647, 2147483629)
_BASES = (1103515245, 845173621)
STEPS_PER_DOUBLING = 8
_SHORT_DIGITS = 6
# Characters of a span, and how many of the smallest span hashes are kept.
SPAN = 16
SPANS_KEPT = 64
_SPAN_DIGITS = 8


class _Powers:
    """Powers of a base modulo a prime, as many as the longest text so far has needed."""

    def __init__(self, base: int, prime: int) -> None:
        self.prime = prime
        self.table = np.array([1, base], dtype=np.int64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.table) < n:
            step = int(self.table[-1]) * int(self.table[1]) % self.prime
            self.table = np.concatenate([self.table, self.table * step % self.prime])
        return self.table[:n]


_POWERS = [_Powers(b, p) for b, p in zip(_BASES, _PRIMES, strict=True)]
_INVERSES = [_Powers(pow(b, -1, p), p) for b, p in zip(_BASES, _PRIMES, strict=True)]


class PrefixHashes:
    """Prefix arrays of one text; NULL counts as empty. Positions are code points."""

    def __init__(self, text: str | None) -> None:
        codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64) + 1
        self.size = len(codes)
        self.prefixes = []
        for powers in _POWERS:
            sums = np.zeros(self.size + 1, dtype=np.int64)
            np.cumsum(codes * powers.upto(self.size) % powers.prime, out=sums[1:])
            self.prefixes.append(sums)

    def spans(self, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        """One 62-bit hash for each span, equal for equal spans wherever they lie."""
        both = []
        for sums, inverse in zip(self.prefixes, _INVERSES, strict=True):
            shift = inverse.upto(self.size + 1)[start]
            both.append((sums[end] - sums[start]) % inverse.prime * shift % inverse.prime)
        return (both[0] << 31) | both[1]

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest span from ``start`` that also stands at ``other_start`` of the other text."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans(start, start + middle) == other.spans(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


@lru_cache(maxsize=8)
def _lengths(size: int) -> np.ndarray:
    """The lengths at which a text of this size has short hashes, ascending."""
    steps = np.arange(STEPS_PER_DOUBLING * max(1, size.bit_length()))
    lengths = np.unique(np.ceil(2 ** (steps / STEPS_PER_DOUBLING)).astype(np.int64))
    return lengths[lengths <= size]


def smallest_spans(hashes: PrefixHashes) -> np.ndarray:
    """The ``SPANS_KEPT`` smallest different hashes among all spans of ``SPAN`` characters, ascending."""
    starts = np.arange(max(0, hashes.size - SPAN + 1))
    # Multiplying spreads the hashes evenly, so that the smallest ones are a fair sample of the spans.
    mixed = hashes.spans(starts, starts + SPAN).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    found = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - 4 * _SPAN_DIGITS)
    small = np.unique(found[found <= (4 * SPANS_KEPT << 4 * _SPAN_DIGITS) // max(1, len(found))])
    return (small if len(small) >= SPANS_KEPT else np.unique(found))[:SPANS_KEPT]


def fingerprint(text: str | None) -> str:
    """``size-whole-starts-ends-spans``, all hexadecimal. Equal texts have equal fingerprints; NULL counts as empty."""
    hashes = PrefixHashes(text)
    n = hashes.size
    whole = int(hashes.spans(0, n)) if n else 0
    lengths = _lengths(n) if n else np.array([], dtype=np.int64)
    short = (1 << (4 * _SHORT_DIGITS)) - 1
    ends = [hashes.spans(np.zeros_like(lengths), lengths), hashes.spans(n - lengths, np.full_like(lengths, n))]
    texts = ["".join(f"{x:0{_SHORT_DIGITS}x}" for x in (e & short).tolist()) for e in ends]
    spans = "".join(f"{x:0{_SPAN_DIGITS}x}" for x in smallest_spans(hashes).tolist())
    return f"{n:x}-{whole:016x}-{texts[0]}-{texts[1]}-{spans}"


def _agreement(a: str, b: str, size: int) -> float:
    """Characters that two lists of short hashes agree on: between the last equal length and the next one."""
    low, high = 0, min(len(a), len(b)) // _SHORT_DIGITS
    limit = high
    while low < high:
        middle = (low + high + 1) // 2
        at = slice((middle - 1) * _SHORT_DIGITS, middle * _SHORT_DIGITS)
        low, high = (middle, high) if a[at] == b[at] else (low, middle - 1)
    if low == 0:
        return 0.0
    lengths = _lengths(size)
    following = lengths[low] - 1 if low < limit else size
    return (lengths[low - 1] + following) / 2


def _shared_spans(a: str, b: str) -> float:
    """Estimated share of the spans of two texts together that stand in both."""
    one, other = ({x[i : i + _SPAN_DIGITS] for i in range(0, len(x), _SPAN_DIGITS)} for x in (a, b))
    smallest = sorted(one | other)[:SPANS_KEPT]
    return sum(x in one and x in other for x in smallest) / max(1, len(smallest))


def likeness(a: str, b: str) -> float:
    """Share of the longer text that two texts have in common; 1 only for equal texts.

    It is what agrees at their start and end or, if that is more, what the spans they share make up.
    """
    if a == b:
        return 1.0
    (a_size, _, a_starts, a_ends, a_spans), (b_size, _, b_starts, b_ends, b_spans) = a.split("-"), b.split("-")
    sizes = int(a_size, 16), int(b_size, 16)
    if not min(sizes):
        return 0.0
    shared = _agreement(a_starts, b_starts, min(sizes)) + _agreement(a_ends, b_ends, min(sizes))
    both = _shared_spans(a_spans, b_spans)
    shared = max(shared, both / (1 + both) * sum(sizes))
    return float(min(shared, min(sizes), max(sizes) - 1) / max(sizes))


def with_fingerprints(texts: DataFrame, text_col: str, others: Sequence[str] = ()) -> DataFrame:
    """``texts`` with each text column replaced by its fingerprint, and ``<other>_likeness`` to the first of them.

    Whole texts are hashed. A column keeps its name; NULL texts count as empty, and an empty table stays empty.
    """
    columns = [text_col, *others]
    schema = ", ".join([*(f"`{c}` string" for c in columns), *(f"`{c}_likeness` double" for c in others)])

    @F.pandas_udf(schema)
    def marks(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        # Neighbouring rows often hold the same text in different columns.
        known = lru_cache(maxsize=4)(fingerprint)
        for batch in batches:
            rows = []
            for row in zip(*batch, strict=True):
                prints = [known(t) for t in row]
                rows.append([*prints, *(likeness(prints[0], p) for p in prints[1:])])
            yield pd.DataFrame(rows, columns=[*columns, *(f"{c}_likeness" for c in others)])

    kept = [F.col(f"`{c}`") for c in texts.columns if c not in columns]
    marked = texts.select(*kept, marks(*(F.col(f"`{c}`") for c in columns)).alias("_marks"))
    return marked.select(*kept, "_marks.*")
