"""The tone of articles, and how it changes where coverage of a topic does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def article_tone(filtered: DataFrame, tone: Column) -> DataFrame:
    """(text_id, tone): positive less negative tokens over both together, from -1 to 1.

    ``tone`` gives 1, -1 or 0 for a token's lemma.  Articles without a
    positive or negative token have no tone and no row.
    """
    return filtered.select("text_id", tone.alias("tone")).where("tone != 0") \
        .groupBy("text_id").agg(F.avg("tone").alias("tone"))


def largest_shifts(shifts: DataFrame) -> DataFrame:
    """(topic, event_month, score): the month in which each topic's coverage changed most.

    Scores that differ by less than a billionth tie, and the earliest month wins.
    """
    scored = shifts.where("score IS NOT NULL").select("topic", "month_start", "score")
    largest = scored.groupBy("topic").agg(F.max(F.abs("score")).alias("largest"))
    return (scored.join(F.broadcast(largest), "topic").where(F.abs("score") >= F.col("largest") * (1 - 1e-9))
            .groupBy("topic").agg(F.min_by(F.struct("month_start", "score"), "month_start").alias("e"))
            .select("topic", F.col("e.month_start").alias("event_month"), "e.score"))


def event_tone(attached: DataFrame, tones: DataFrame, shifts: DataFrame, months: int = 3) -> DataFrame:
    """(topic, event_month, score, tone_before, tone_after) around each topic's largest shift.

    A side's tone is the mean over its articles, weighted by their share of
    the topic.  There is one event for each topic, so the events are
    broadcast, and only sums are shuffled.
    """
    events = largest_shifts(shifts)
    offset = F.months_between(F.trunc("pub_date", "month"), "event_month")
    weighted = (attached.join(tones, "text_id").select("pub_date", "tone", F.posexplode("topic").alias("topic", "share"))
                .join(F.broadcast(events), "topic").where((offset >= -months) & (offset < months)))
    before = offset < 0

    def mean(side: Column) -> Column:
        weight = F.sum(F.when(side, F.col("share")))
        return F.when(weight > 0, F.sum(F.when(side, F.col("share") * F.col("tone"))) / weight)

    sides = weighted.groupBy("topic").agg(mean(before).alias("tone_before"), mean(~before).alias("tone_after"))
    return events.join(sides, "topic", "left").select("topic", "event_month", "score", "tone_before", "tone_after")
