"""Review sentiment learned from labelled reviews with Spark ML.

Features are hashed word and word-pair counts of the trimmed, lower-cased text, weighted by inverse document
frequency, plus the rating as a category; a multinomial logistic regression is fitted on the executors.
Labelled reviews whose id ends in 0-3 are held out of training and score the model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    NGram,
    OneHotEncoder,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELS = ("POSITIVE", "NEGATIVE", "NEUTRAL")
HELD_OUT_LAST_CHARS = ("0", "1", "2", "3")
HASH_FEATURES = 1 << 14


def is_held_out(review_id: Column) -> Column:
    """Labelled reviews kept out of training: ids ending in 0, 1, 2 or 3."""
    return F.substring(review_id, -1, 1).isin(*HELD_OUT_LAST_CHARS)


def features(reviews: DataFrame) -> DataFrame:
    """Model inputs: normalised text and the rating as a category (missing ratings form their own)."""
    return reviews.select(
        "review_id", "sentiment",
        F.lower(F.trim(F.coalesce(F.col("review_text"), F.lit("")))).alias("text"),
        F.coalesce(F.col("rating").cast("string"), F.lit("none")).alias("rating_key"),
    )


def sentiment_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}']+", minTokenLength=1),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        StringIndexer(inputCol="rating_key", outputCol="rating_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="rating_idx", outputCol="rating_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["tfidf", "rating_vec"], outputCol="features"),
        StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc"),
        LogisticRegression(family="multinomial", maxIter=20, regParam=0.001, elasticNetParam=0.0),
    ])


@dataclass
class SentimentModel:
    model: PipelineModel
    held_out_accuracy: float
    held_out_rows: int

    def predict(self, reviews: DataFrame) -> DataFrame:
        """``(review_id, predicted_sentiment)`` for the given staged reviews."""
        labels = self.model.stages[-2].labels
        scored = self.model.transform(features(reviews).withColumn("sentiment", F.lit(labels[0])))
        to_label = IndexToString(inputCol="prediction", outputCol="predicted_sentiment", labels=labels)
        return to_label.transform(scored).select("review_id", "predicted_sentiment")


def train_sentiment(stg_reviews: DataFrame) -> SentimentModel:
    """Fit on labelled reviews outside the held-out set and score the held-out ones."""
    labelled = features(stg_reviews.where(F.col("sentiment").isin(*LABELS)))
    train = labelled.where(~is_held_out(F.col("review_id")))
    test = labelled.where(is_held_out(F.col("review_id")))
    model = sentiment_pipeline().fit(train)
    labels = model.stages[-2].labels
    scored = model.transform(test.withColumn("_truth", F.col("sentiment")).withColumn("sentiment", F.lit(labels[0])))
    mapped = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)
    stats = mapped.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col("_truth")).alias("hits")
    ).collect()[0]
    accuracy = stats.hits / stats.n if stats.n else float("nan")
    return SentimentModel(model, accuracy, stats.n)


def predict_unlabelled(stg_reviews: DataFrame, model: SentimentModel) -> DataFrame:
    """Predicted sentiment for every staged review without a label."""
    return model.predict(stg_reviews.where(F.col("sentiment").isNull()))
