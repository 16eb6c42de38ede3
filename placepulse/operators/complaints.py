"""What unhappy customers write about: the words most typical of a brand's negative reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placepulse.operators.marts import MIN_BRAND_LOCATIONS

WORDS_PER_BRAND = 10
_EXACT = "decimal(38,0)"


def brand_complaint_words(reviews: DataFrame, master: DataFrame, words_per_brand: int = WORDS_PER_BRAND) -> DataFrame:
    """The words whose share of a brand's negative reviews exceeds that of its positive ones most.

    ``reviews`` holds one row per review. Ratings up to 2 are negative, from 4 on positive. A review counts once per
    word. Words are counted per place first, so a place with very many reviews reaches its brand as one row per word.
    Shares are compared exactly; of equal words the smaller one comes first.
    """
    sized = Window.partitionBy("brand")
    brands = (
        master.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("locations"))
        .where(F.col("locations") >= MIN_BRAND_LOCATIONS).select("brand")
    )
    places = master.select("fsq_place_id", "brand").join(brands, "brand")
    judged = reviews.where(
        F.col("review_text").isNotNull() & F.col("entity_id").isNotNull() & ((F.col("rating") <= 2) | (F.col("rating") >= 4))
    ).select("entity_id", (F.col("rating") <= 2).alias("bad"), "review_text")
    counts = (F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    sums = (F.sum("bad").alias("bad"), F.sum("good").alias("good"))

    words = F.array_distinct(F.transform(F.regexp_extract_all("review_text", F.lit(r"(\p{L}+)")), F.lower))
    per_place = judged.select("entity_id", "bad", F.explode(words).alias("word")).groupBy("entity_id", "word").agg(*counts)
    of_word = per_place.join(places, F.col("entity_id") == F.col("fsq_place_id")).groupBy("brand", "word").agg(*sums)
    of_brand = (
        judged.groupBy("entity_id").agg(*counts).join(places, F.col("entity_id") == F.col("fsq_place_id"))
        .groupBy("brand").agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good")).where("all_bad > 0")
    )
    # Over the common denominator all_bad * all_good, which is the same for all words of a brand.
    good_ones = F.greatest(F.col("all_good"), F.lit(1))
    over = F.col("bad").cast(_EXACT) * good_ones.cast(_EXACT) - F.col("good").cast(_EXACT) * F.col("all_bad").cast(_EXACT)
    typical = of_word.join(of_brand, "brand").withColumn("over", over).where("over > 0")
    rank = F.row_number().over(sized.orderBy(F.desc("over"), "word"))
    return typical.withColumn("word_rank", rank.cast("bigint")).where(F.col("word_rank") <= words_per_brand).select(
        "brand", "word_rank", "word", F.col("bad").alias("negative_reviews"), F.col("good").alias("positive_reviews"),
        (F.col("bad") / F.col("all_bad") - F.col("good") / good_ones).alias("excess"),
    )
