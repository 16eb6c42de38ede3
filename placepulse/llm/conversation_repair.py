"""Repairing the structure of conversations at the lowest cost.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an assistant turn. Turns can
be kept, given another role, deleted or inserted, each at a cost. Blank turns and turns that were said before have to
go; turns that break off cost extra if they stay.

What an edit costs depends only on a turn's role and fault, so a conversation is a sequence over a dozen symbols, and
the same stretches come up in conversation after conversation. Re-Pair finds them: it replaces frequent pairs of symbols
by new ones, each a rule. Every rule has one min-plus transfer matrix, with the cheapest way from each state of the
grammar to each other, made from those of its two halves. Its edits are kept as a rope that points to the halves' ropes
and is only written out to settle ties. A conversation is then the product of a few matrices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placepulse.sources.scratch import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST = 3
DELETE_COST = 4
INSERT_COST = 3
TRUNCATED_COST = 3

# States: nothing said yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_FINAL = (START, ASSISTANT)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}

# Symbols: a turn that must go, or the initial of a turn's role ("x": none that can stay), in capitals if it breaks off.
_GONE = "-"
_SYMBOLS = (_GONE, *"suaxSUAX")

_WORD = r"[^\x20\x09-\x0D]"
_EDITS = "array<struct<before:array<string>,stays:boolean,role:string,after:array<string>>>"


def _written(rope) -> str:
    """The edits of a rope: a text, or a pair of ropes."""
    parts, rest = [], [rope]
    while rest:
        part = rest.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            rest += (part[1], part[0])
    return "".join(parts)


def _better(one, other) -> bool:
    """Whether ``one`` costs less than ``other``, or as much and its edits come first in the alphabet.

    Equally dear edits of the same turns never begin with each other, so the order holds for everything built on them.
    """
    return one[0] < other[0] or (one[0] == other[0] and _written(one[1]) < _written(other[1]))


def _product(first: dict, second: dict) -> dict:
    """The transfer matrix of two stretches in a row; ``{(state, state): (cost, rope)}``."""
    best: dict = {}
    for (start, middle), (cost, rope) in first.items():
        for end in range(4):
            after = second.get((middle, end))
            if after:
                way = (cost + after[0], (rope, after[1]))
                if (start, end) not in best or _better(way, best[start, end]):
                    best[start, end] = way
    return best


def _insertions() -> dict:
    """Inserting no, one or two turns."""
    ways = {(state, state): (0, "") for state in range(4)}
    for state in range(4):
        once = _NEXT[state]
        ways.setdefault((state, once), (INSERT_COST, INSERT))
        ways.setdefault((state, _NEXT[once]), (2 * INSERT_COST, INSERT * 2))
    return ways


def _turn(symbol: str) -> dict:
    """The transfer matrix of one turn, with insertions before it."""
    ways = {(state, state): (DELETE_COST, DELETE) for state in range(4)}
    if symbol != _GONE:
        extra = TRUNCATED_COST if symbol.isupper() else 0
        for state, following in _NEXT.items():
            own = symbol.lower() == _ROLES[following][0]
            ways[state, following] = (extra, KEEP) if own else (extra + REROLE_COST, REROLE)
        if symbol.lower() == "s":
            ways[START, SYSTEM] = (extra, KEEP)
    return _product(_insertions(), ways)


def compress(texts: list[str]) -> tuple[list[str], dict[str, str]]:
    """Re-Pair over all ``texts`` together: the shortened texts, and for each new symbol the pair it stands for.

    In every round the most frequent pairs are replaced that have no symbol in common, until no pair occurs twice.
    """
    joined, rules, code = "\n".join(texts), {}, 0xE000
    while True:
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
        pairs = codes[:-1] << np.uint64(32) | codes[1:]
        pairs = pairs[(codes[:-1] != 10) & (codes[1:] != 10)]
        values, counts = np.unique(pairs, return_counts=True)
        used: set[str] = set()
        for i in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts > 1)]:
            pair = chr(int(values[i]) >> 32) + chr(int(values[i]) & 0xFFFFFFFF)
            if used.isdisjoint(pair) and code < 0x110000:
                used.update(pair)
                rules[chr(code)] = pair
                joined = joined.replace(pair, chr(code))
                code += 1
        if not used:
            return joined.split("\n"), rules


def cheapest_edits(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and edits of the cheapest repair of every sequence of turn symbols; ties go to the first in the alphabet."""
    short, rules = compress(sequences)
    matrices = {symbol: _turn(symbol) for symbol in _SYMBOLS}
    for symbol, pair in rules.items():
        matrices[symbol] = _product(matrices[pair[0]], matrices[pair[1]])
    found = []
    for text in short:
        parts = [matrices[symbol] for symbol in text]
        while len(parts) > 1:
            halves = [_product(a, b) for a, b in zip(parts[::2], parts[1::2], strict=False)]
            parts = halves + parts[len(halves) * 2 :]
        whole = _product(parts[0], _insertions()) if parts else {(START, START): (0, "")}
        ways = [(cost, _written(rope)) for (start, end), (cost, rope) in whole.items() if start == START and end in _FINAL]
        found.append(min(ways))
    return found


def _steps(sequence: str, edits: str) -> list[dict]:
    """For every turn: roles inserted before it, whether it stays, its new role if it gets one, roles inserted after it."""
    steps, before, state = [], [], START
    for edit in edits:
        if edit == INSERT:
            state = _NEXT[state]
            before.append(_ROLES[state])
            continue
        role = None
        if edit != DELETE:
            system = edit == KEEP and sequence[len(steps)].lower() == "s"
            state = SYSTEM if system else _NEXT[state]
            role = _ROLES[state] if edit == REROLE else None
        steps.append({"before": before, "stays": edit != DELETE, "role": role, "after": []})
        before = []
    if before:
        steps[-1]["after"] = before
    return steps


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def classified_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id, turn, role, text``) with their ``place`` in the conversation, ``fault`` and ``symbol``.

    A NULL role or text counts as one space. Turns are taken by number, NULL first; turns of the same number by role and
    text. The first fault that applies counts: ``blank``, ``duplicate`` (role and text came up before) or ``truncated``
    (the last character isn't the end of a sentence).
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    said = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    previous = F.concat(_initial(F.lag("role").over(in_order)), _initial(F.col("role")))
    fault = (
        F.when(~F.rlike("text", F.lit(_WORD)), "blank").when(F.row_number().over(said) > 1, "duplicate")
        .when(~F.rlike("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z")), "truncated")
    )
    initial = _initial(F.col("role"))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), F.lit(_GONE)).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return (
        filled.withColumn("place", F.row_number().over(in_order))
        .withColumn("illegal", F.coalesce(~previous.isin("su", "ua", "au"), F.lit(False)))
        .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)))
        .withColumn("fault", fault).withColumn("symbol", symbol)
    )


def repairs(classified: DataFrame) -> DataFrame:
    """One row per conversation: counts of its faults, ``cost`` and ``audit`` of the cheapest repair, and its ``steps``.

    Each different sequence of symbols is solved once, whichever conversations have it.
    """

    def number(condition: Column | str) -> Column:
        return F.count_if(F.coalesce(F.expr(condition) if isinstance(condition, str) else condition, F.lit(False)))

    described = materialize(
        classified.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - number("new_turn"), F.lit(0)).cast("long").alias("gaps"),
            *(number(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
            number("illegal").alias("illegal"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda t: t["symbol"]), "").alias("sequence"),
        )
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = cheapest_edits(list(batch["sequence"]))
            steps = [_steps(s, edits) for s, (_, edits) in zip(batch["sequence"], found, strict=True)]
            yield pd.DataFrame({
                "solved": batch["sequence"], "cost": [c for c, _ in found], "audit": [e for _, e in found], "steps": steps
            })

    solved = materialize(
        described.select("sequence").distinct().mapInPandas(solve, f"solved string, cost long, audit string, steps {_EDITS}")
    )
    return described.join(solved, F.col("sequence") == F.col("solved")).drop("sequence", "solved")


def repaired_turns(classified: DataFrame, repaired: DataFrame) -> DataFrame:
    """The turns after repair: ``conv_id, place, part, role, text``, in order of ``place`` and ``part``."""
    steps = repaired.select(F.col("conv_id").alias("of"), "steps")
    step = F.element_at("steps", F.col("place"))

    def empty(roles: Column) -> Column:
        return F.transform(roles, lambda role: F.struct(role.alias("role"), F.lit("").alias("text")))

    own = F.array(F.struct(F.coalesce("step.role", "role").alias("role"), F.col("text")))
    turns = F.concat(empty(F.col("step.before")), F.when(F.col("step.stays"), own).otherwise(F.array()), empty(F.col("step.after")))
    edited = classified.join(steps, F.col("conv_id").eqNullSafe(F.col("of"))).select("conv_id", "place", "role", "text", step.alias("step"))
    return edited.select("conv_id", "place", F.posexplode(turns).alias("part", "said")).select("conv_id", "place", "part", "said.*")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's ``role:text`` lines, of turns as :func:`repaired_turns` returns them.

    Turns pass through in order and only a running hash is kept, so a conversation may have any length.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, new, role, text in zip(batch["conv_id"], batch["first"], batch["role"], batch["text"], strict=True):
                if new:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if running:
            yield pd.DataFrame([(current, running.hexdigest())], columns=["conv_id", "sha256"])

    in_order = Window.partitionBy("conv_id").orderBy("place", "part")
    marked = turns.withColumn("first", F.row_number().over(in_order) == 1)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return marked.mapInPandas(digest, f"conv_id {kind}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per different ``conversations.conv_id``: its faults in ``turns``, the cheapest repair and its digest.

    A conversation without turns has no faults and an empty repair. An empty table gives an empty result; repeated rows
    are duplicates of each other; turns with a NULL ``conv_id`` are one conversation.
    """
    classified = materialize(classified_turns(turns))
    repaired = materialize(repairs(classified))
    digests = conversation_digests(repaired_turns(classified, repaired))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    reported = repaired.drop("steps").withColumnRenamed("conv_id", "of").join(
        digests.withColumnRenamed("conv_id", "digest_of"), F.col("of").eqNullSafe(F.col("digest_of")), "left"
    )
    return conversations.select("conv_id").distinct().join(reported, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256"),
    )
