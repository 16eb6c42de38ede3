"""Clusters of places connected through shared phone numbers.

Places and phone keys form a bipartite graph. Labels propagate by alternating two aggregations: every phone
takes the smallest label of its places, every place the smallest label of its phones, until no label
changes; each component ends labelled with its smallest place id. No pairs of places are ever formed, so a
head-office number shared by a whole chain costs one edge per place, and each round is a join plus a
``min`` aggregation that combines partially before its shuffle; the join on such a number is salted. Each round's labels are checkpointed to the
cluster's checkpoint folder, which keeps lineage short and lets a lost executor recompute only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.functions.text import phone_key
from placepulse.operators.joins import hot_keys, salted_left_join
from placepulse.sources.tables import checkpoint_dir


def phone_edges(places: DataFrame) -> DataFrame:
    """Distinct (place, phone key) pairs of rows with a place id and a usable ten-digit number."""
    return (
        places.select(F.col("fsq_place_id").alias("place"), phone_key(F.col("tel")).alias("phone"))
        .where(F.col("place").isNotNull() & F.col("phone").isNotNull())
        .distinct()
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_places(edges: DataFrame) -> DataFrame:
    """``(place, label)`` for every place with an edge; ``label`` is the smallest place id of its component.

    Phone numbers shared by very many places (a chain's head office) are found once from the edge counts,
    and the join that hands phone labels back to places salts them over several tasks.
    """
    spark = edges.sparkSession
    edges = _checkpoint(edges)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys(edges.groupBy("phone").agg(F.count(F.lit(1)).alias("n")), "phone", "n", partitions)
    labels = _checkpoint(edges.select("place").distinct().withColumn("label", F.col("place")))
    while True:
        phone_labels = edges.join(labels, "place").groupBy(F.col("phone").alias("_pl_phone")).agg(
            F.min("label").alias("plabel")
        )
        handed = salted_left_join(edges, phone_labels, "phone", "_pl_phone", hot)
        candidate = handed.groupBy("place").agg(F.min("plabel").alias("new_label"))
        updated = _checkpoint(
            labels.join(candidate, "place", "left").select(
                "place", F.least("label", F.coalesce("new_label", "label")).alias("label")
            )
        )
        changed = updated.join(labels.withColumnRenamed("label", "old"), "place").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            return labels


def place_duplicate_clusters(places: DataFrame) -> DataFrame:
    """Places whose phone-number component holds at least two places, with its smallest id and size."""
    labels = connected_places(phone_edges(places))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")).where(F.col("cluster_size") >= 2)
    return labels.join(sizes, "label").select(
        F.col("place").alias("fsq_place_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )
