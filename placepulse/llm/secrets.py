"""Scanning texts for secrets, with a random forest that removes false positives.

Every long run of key-like characters with a digit is a candidate, and so is whatever is assigned to a name like
``password`` or ``API_KEY``, of any length. Most are harmless: checksums, ids, paths. A random
forest judges each by its length, how often the kind of character changes, how much of it is dictionary words, the
path it is from and the words beside it. It learns from labelled findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.llm.personal_data import find_matches, without_marks

# Words that the dictionary holds at most, the most frequent beside the labelled findings.
DICTIONARY_WORDS = 2000
TREES = 30
NEIGHBOUR_CHARS = 40

_SECRET_NAME = "token|secret|passw|pwd|api.?key|access.?key|auth(?!or)|credential"
_ASSIGNED = rf"(?i:{_SECRET_NAME})[A-Za-z0-9_.-]{{0,20}}[\"']?\s{{0,3}}(?:=>|:=|[:=])\s{{0,3}}"
# What is assigned comes first, in quotes or without. The short condition before it spares most places the long one.
# An equals sign ends a name; in a run it can only be padding.
_CANDIDATE = (
    rf"(?<=[:=>]\s{{0,3}}[\"'])(?<={_ASSIGNED}[\"'])[^\"'\n]++(?=[\"'])"
    rf"|(?<=[:=>]\s{{0,3}}[\"']?)(?<={_ASSIGNED}[\"']?)[^\s\"'&;,=:>][^\s\"'&;,]*(?<!\.)"
    r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
)
_MEASURES = [
    "length", "changes", "digits", "capitals", "different", "dictionary", "test_path", "named_secret", "named_hash",
    "assigned", "quoted",
]


def candidates(texts: DataFrame) -> DataFrame:
    """One row per candidate: the columns of ``texts`` but ``text``, its ``start``, ``end``, ``value`` and neighbours.

    Positions are code points, ends exclusive. NULL and empty texts have no candidates.
    """
    kept = [F.col(f"`{c}`") for c in texts.columns if c not in ("text", "plain", "found")]
    plain = texts.select(*kept, without_marks(F.col("text")).alias("plain"))
    found = F.filter(find_matches(F.col("plain"), _CANDIDATE, "secret"), lambda m: m["end"] > m["start"])
    has_any = F.col("plain").rlike(_CANDIDATE)
    near = F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
            F.substring("plain", F.greatest(m["start"] - NEIGHBOUR_CHARS, F.lit(0)) + 1,
                        F.least(m["start"], F.lit(NEIGHBOUR_CHARS))).alias("before"),
            F.substring("plain", m["end"] + 1, F.lit(NEIGHBOUR_CHARS)).alias("after"),
        ),
    )
    return plain.where(has_any).select(*kept, F.explode(near).alias("found")).select(*kept, "found.*")


def measured(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the forest's measures; ``found`` has the columns of :func:`candidates` and a ``path``."""
    value, before, path = F.col("value"), F.lower("before"), F.lower(F.coalesce("path", F.lit("")))
    size = F.length(value)

    def count(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    changes = "(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Za-z0-9])(?=[+/_=-])"
    runs = F.regexp_extract_all(F.lower(value), F.lit("([a-z]{3,})"))
    known = F.filter(runs, lambda r: F.array_contains(F.array(*map(F.lit, dictionary or [""])), r))
    covered = F.length(F.array_join(known, "")) / size
    flags = {
        "test_path": path.rlike("test|example|sample|fixture|docs?/"),
        "named_secret": before.rlike(rf"({_SECRET_NAME})[^\n]{{0,12}}$"),
        "named_hash": before.rlike(r"(commit|sha|md5|checksum|digest|revision|uuid|etag|build)[^\n]{0,12}$"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$"),
        "quoted": before.rlike("[\"']$"),
    }
    numbers = {
        "length": size, "changes": count(changes), "digits": count("[0-9]"), "capitals": count("[A-Z]"),
        "different": F.size(F.array_distinct(F.split(value, ""))) / size, "dictionary": covered,
    }
    return found.withColumns({k: v.cast("double") for k, v in (numbers | flags).items()})


class SecretModel:
    """A dictionary and a fitted forest."""

    def __init__(self, dictionary: list[str], forest: PipelineModel) -> None:
        self.dictionary, self.forest = dictionary, forest

    def judge(self, found: DataFrame) -> DataFrame:
        """``found`` with ``probability`` of being a secret."""
        judged = self.forest.transform(measured(found, self.dictionary))
        return judged.withColumn("chance", vector_to_array("probability")[1]).select(
            *found.columns, F.col("chance").alias("probability")
        )


def train(findings: DataFrame, trees: int = TREES, seed: int = 0) -> SecretModel:
    """Learn from labelled findings: ``path``, ``text`` around one candidate, and ``label`` (1: secret, 0: not).

    All findings are used, so their number is the caller's to bound. Texts without a candidate are ignored.
    """
    found = candidates(findings.select("path", "text", "label")).where(F.col("label").isin(0, 1))
    words = F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit("([a-z]{3,})")))
    counts = found.select(words.alias("word")).groupBy("word").count()
    dictionary = [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=8, seed=seed)
    steps = Pipeline(stages=[VectorAssembler(inputCols=_MEASURES, outputCol="features"), forest])
    return SecretModel(dictionary, steps.fit(measured(found.withColumn("label", F.col("label").cast("double")), dictionary)))


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """``(doc_id, start, end, value, probability)`` of every candidate that the forest takes for a secret."""
    found = candidates(docs.select("doc_id", F.col("source").alias("path"), "text"))
    return model.judge(found).where("probability >= 0.5").select("doc_id", "start", "end", "value", "probability")
