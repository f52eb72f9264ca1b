"""Monthly topic series: trailing moving averages, correlations and spread.

Monthly series have one row per calendar month (82 for the whole corpus
period), so the unpartitioned windows and one-row aggregates here are
bounded by the calendar, not by the data.  Per-country series partition
their windows by country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.functions.shards import month_start
from topiclens.functions.stats import pearson

DEFAULT_K = 10


def moving_average(monthly: DataFrame, columns: list[str], outputs: list[str], window: int = 3,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Append trailing means over this row and ``window - 1`` preceding rows.

    The window counts rows, not calendar months: a missing month is not
    filled.  With fewer than ``window`` rows available the mean is NULL,
    not a partial mean.
    """
    spec = Window.partitionBy(*(partition_by or [])).orderBy("year", "month") \
        .rowsBetween(-(window - 1), 0)
    full = F.count(F.lit(1)).over(spec) == F.lit(window)
    return monthly.select("*", *[F.when(full, F.avg(c).over(spec)).alias(o)
                                 for c, o in zip(columns, outputs)])


def smoothed_topics(monthly: DataFrame, window: int = 3, k: int = DEFAULT_K) -> DataFrame:
    """topics_by_month rows with ma0..ma{k-1} appended."""
    return moving_average(monthly, [f"topic{i}" for i in range(k)], [f"ma{i}" for i in range(k)], window)


def topic_trends(smoothed: DataFrame, topics: list[int] | None = None,
                 labels: list[str] | None = None, k: int = DEFAULT_K) -> DataFrame:
    """(month_start, topic, smoothed): long-form smoothed series of chosen topics."""
    chosen = list(range(k)) if topics is None else list(topics)
    names = [labels[i] if labels else f"topic{i}" for i in chosen]
    stacked = ", ".join(f"'{name}', ma{i}" for i, name in zip(chosen, [n.replace("'", "''") for n in names]))
    return smoothed.select(
        month_start("year", "month").alias("month_start"),
        F.expr(f"stack({len(chosen)}, {stacked}) AS (topic, smoothed)"))


def labelled_trends(monthly: DataFrame, labels: DataFrame, window: int = 3, k: int = DEFAULT_K) -> DataFrame:
    """(month_start, topic, label, share, smoothed) for every month and topic; ``labels`` holds (topic, label)."""
    stacked = ", ".join(f"{i}, topic{i}, ma{i}" for i in range(k))
    series = smoothed_topics(monthly, window, k).select(
        month_start("year", "month").alias("month_start"), F.expr(f"stack({k}, {stacked}) AS (topic, share, smoothed)"))
    return series.join(F.broadcast(labels), "topic", "left") \
        .select("month_start", F.col("topic").cast("int"), "label", "share", "smoothed")


def topic_correlation(series: DataFrame, prefix: str = "topic", k: int = DEFAULT_K,
                      complete_rows_only: bool = False) -> DataFrame:
    """(a, b, r) for every topic pair a < b, all from one aggregation over the months.

    With ``complete_rows_only`` each pair uses only rows where both values are
    present (smoothed series have NULL leading months).
    """
    def pair(a: int, b: int):
        x, y = F.col(f"{prefix}{a}"), F.col(f"{prefix}{b}")
        if complete_rows_only:
            both = x.isNotNull() & y.isNotNull()
            x, y = F.when(both, x), F.when(both, y)
        return pearson(x, y).alias(f"r_{a}_{b}")

    pairs = [(a, b) for a in range(k) for b in range(a + 1, k)]
    row = series.agg(*[pair(a, b) for a, b in pairs])
    stacked = ", ".join(f"{a}, {b}, r_{a}_{b}" for a, b in pairs)
    return row.select(F.expr(f"stack({len(pairs)}, {stacked}) AS (a, b, r)")) \
        .select(F.col("a").cast("int"), F.col("b").cast("int"), F.col("r").cast("double"))


def topic_variation(monthly: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(topic, stddev, value_range, mean) of each topic's monthly means."""
    stacked = ", ".join(f"{i}, topic{i}" for i in range(k))
    values = monthly.select(F.expr(f"stack({k}, {stacked}) AS (topic, value)"))
    return values.groupBy(F.col("topic").cast("int").alias("topic")).agg(
        F.stddev_samp("value").alias("stddev"),
        (F.max("value") - F.min("value")).alias("value_range"),
        F.avg("value").alias("mean"))


def country_monthly_series(attached: DataFrame, topic: int = 8, window: int = 3) -> DataFrame:
    """(country, year, month, articles, share8, ma8) with smoothing inside each country."""
    share = f"share{topic}"
    monthly = (attached.groupBy("country", F.year("pub_date").alias("year"), F.month("pub_date").alias("month"))
               .agg(F.count("*").alias("articles"), F.avg(F.col("topic")[topic]).alias(share)))
    return moving_average(monthly, [share], [f"ma{topic}"], window, partition_by=["country"])


def country_yearly_profiles(attached: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(country, year, articles, topic0..): mean topic shares per country and publication year."""
    return attached.groupBy("country", F.year("pub_date").alias("year")).agg(
        F.count("*").alias("articles"), *[F.avg(F.col("topic")[i]).alias(f"topic{i}") for i in range(k)])


def topic_yearly_change(attached: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(topic, year, share, change): each topic's mean share per year, countries pooled,
    and its change from the previous year present (NULL for the first year).

    One aggregate row per year; the window runs over years within a topic,
    so its groups are bounded by the calendar.
    """
    yearly = attached.groupBy(F.year("pub_date").alias("year")).agg(
        *[F.avg(F.col("topic")[i]).alias(f"topic{i}") for i in range(k)])
    stacked = ", ".join(f"{i}, topic{i}" for i in range(k))
    long = yearly.select("year", F.expr(f"stack({k}, {stacked}) AS (topic, share)"))
    previous = F.lag("share").over(Window.partitionBy("topic").orderBy("year"))
    return long.select(F.col("topic").cast("int"), "year", "share", (F.col("share") - previous).alias("change"))


def topic_event_shifts(attached: DataFrame, months: int = 3, k: int = DEFAULT_K) -> DataFrame:
    """Each topic's coverage in the months before and from each month on.

    Returns month_start, topic, articles_before, articles_after, share_before,
    share_after and score, the difference of the mean shares over its standard
    error: above 0 for more coverage from that month on, NULL if the shares
    don't vary at all.  Both sides must lie inside the corpus's period and
    hold two articles at least.

    The articles are reduced to a count, a mean and a sum of squared
    deviations for each month and topic.  Those can be merged exactly, so the
    windows run over the calendar's months alone.
    """
    start = F.trunc("pub_date", "month")
    moments = [F.struct(F.avg(F.col("topic")[i]).alias("mean"),
                        (F.var_pop(F.col("topic")[i]) * F.count("*")).alias("spread")).alias(f"m{i}") for i in range(k)]
    monthly = attached.groupBy(start.alias("month_start")).agg(F.count("*").alias("n"), *moments)
    period = monthly.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
    calendar = period.select("first", "last", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month_start"))
    stacked = ", ".join(f"{i}, m{i}" for i in range(k))
    series = calendar.join(monthly, "month_start", "left").select(
        "month_start", "first", "last", "n", F.expr(f"stack({k}, {stacked}) AS (topic, m)")) \
        .select("*", F.when(F.col("n").isNotNull(), F.struct("n", "m.mean", "m.spread")).alias("part"))
    by_topic = Window.partitionBy("topic").orderBy("month_start")
    before = F.collect_list("part").over(by_topic.rowsBetween(-months, -1))  # leaves months without articles out
    after = F.collect_list("part").over(by_topic.rowsBetween(0, months - 1))
    inside = (F.add_months("month_start", -months) >= F.col("first")) & \
             (F.add_months("month_start", months - 1) <= F.col("last"))
    sides = series.select("month_start", "topic", inside.alias("inside"), before.alias("b"), after.alias("a")).where("inside")

    def total(parts: str, value) -> Column:
        return F.aggregate(parts, F.lit(0.0), lambda sum_, p: sum_ + value(p))

    for side in "ba":
        sides = sides.withColumn(f"n_{side}", total(side, lambda p: p["n"])).where(F.col(f"n_{side}") >= 2) \
            .withColumn(f"mean_{side}", total(side, lambda p: p["n"] * p["mean"]) / F.col(f"n_{side}")) \
            .withColumn(f"var_{side}", total(side, lambda p: p["spread"] + p["n"] * (p["mean"] - F.col(f"mean_{side}")) ** 2)
                        / (F.col(f"n_{side}") - 1))
    error = F.sqrt(F.col("var_b") / F.col("n_b") + F.col("var_a") / F.col("n_a"))
    return sides.select(
        "month_start", F.col("topic").cast("int"), F.col("n_b").cast("bigint").alias("articles_before"),
        F.col("n_a").cast("bigint").alias("articles_after"), F.col("mean_b").alias("share_before"),
        F.col("mean_a").alias("share_after"),
        F.when(error >= 1e-9, (F.col("mean_a") - F.col("mean_b")) / error).alias("score"))
