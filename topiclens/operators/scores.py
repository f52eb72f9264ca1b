"""Press-freedom scores next to country topic profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.functions.stats import pearson
from topiclens.operators.profiles import long_profile
from topiclens.sources.scores import latest_scores

DEFAULT_K = 10


def profile_with_scores(profile: DataFrame, scores: DataFrame, topic: int = 8) -> DataFrame:
    """(country, freedom, share): each profile country's latest non-NULL score and topic share."""
    latest = latest_scores(scores)
    return profile.select("country", F.col(f"topic{topic}").alias("share")) \
        .join(latest, "country", "left").select("country", "freedom", "share")


def score_topic_correlation(profile: DataFrame, scores: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(topic, countries, r): Pearson correlation of score and topic share over scored countries.

    Every topic gets a row; countries without a score are left out of its
    count and correlation.
    """
    scored = long_profile(profile, ["country"], k).join(latest_scores(scores), "country", "left")
    has_score = F.col("freedom").isNotNull()
    return scored.groupBy("topic").agg(
        F.count_if(has_score).alias("countries"),
        pearson(F.col("freedom").cast("double"), F.when(has_score, F.col("share"))).alias("r"))
