"""From valid tokens to lemma bags: tag, stop-list and frequency-band filters.

Scale notes
-----------
* Tag filters are plain predicates; the stop list (a fixed word list) is
  broadcast, so filtering tokens never shuffles them.
* Lemma counts aggregate map-side before the shuffle by lemma, so a lemma
  on a tenth of all rows costs one partial row per task.  For counting,
  the stop list is applied after aggregation, on one row per lemma.
* Cutoffs reduce to one row and reach the band filter as a scalar
  subquery; nothing is collected to the driver.
* The band (mid-frequency lemmas) is applied with a left semi join on
  lemma.  Adaptive execution broadcasts it when small and otherwise splits
  skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.functions.formatting import percent
from topiclens.operators.joins import broadcast_if_small

# Tags removed outright: full stop, comma, single quote, double quote, and
# the string 'null' that marks HTML markup tokens.
EXCLUDED_TAGS = (".", ",", "'", '"', "null")

# Tag prefixes removed: m (numbers), f (foreign words, formulae, unclassified), np (proper nouns).
EXCLUDED_TAG_PREFIXES = ("m", "f", "np")

LOW_QUANTILE = 0.8
HIGH_QUANTILE = 0.99


def tag_allowed(pos: Column | str = "pos", tags=EXCLUDED_TAGS, prefixes=EXCLUDED_TAG_PREFIXES) -> Column:
    column = F.col(pos) if isinstance(pos, str) else pos
    keep = ~column.isin(*tags)
    for prefix in prefixes:
        keep &= ~column.startswith(prefix)
    return keep


def drop_tags(tokens: DataFrame, tags=EXCLUDED_TAGS, prefixes=EXCLUDED_TAG_PREFIXES) -> DataFrame:
    return tokens.where(tag_allowed("pos", tags, prefixes))


def drop_stopwords(rows: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Remove rows whose lemma is listed (exact match); NULL lemmas go too."""
    stop = broadcast_if_small(stop_list.select("lemma"))
    return rows.where(F.col("lemma").isNotNull()).join(stop, "lemma", "left_anti")


def filter_tokens(valid: DataFrame, stop_list: DataFrame, tags=EXCLUDED_TAGS,
                  prefixes=EXCLUDED_TAG_PREFIXES) -> DataFrame:
    """Valid tokens without punctuation, markup, numbers, foreign words, proper nouns and stop words."""
    columns = valid.columns
    return drop_stopwords(drop_tags(valid, tags, prefixes), stop_list).select(*columns)


def lemma_frequencies(valid: DataFrame, stop_list: DataFrame, tags=EXCLUDED_TAGS,
                      prefixes=EXCLUDED_TAG_PREFIXES) -> DataFrame:
    """Occurrences of each lemma among the filtered tokens.

    Equal to ``filter_tokens(...).groupBy('lemma').count()``, but the stop
    list is applied to the aggregated lemmas rather than to every token.
    """
    counts = drop_tags(valid, tags, prefixes).groupBy("lemma").agg(F.count("*").alias("count"))
    return drop_stopwords(counts, stop_list).select("lemma", "count")


def frequency_cutoffs(freq: DataFrame, low: float = LOW_QUANTILE, high: float = HIGH_QUANTILE,
                      relative_error: float | None = None) -> DataFrame:
    """One row (lo, hi, lemmas): quantiles of the counts, each lemma weighted once.

    Exact discrete percentiles by default: the smallest observed count c
    with at least p of all lemmas at or below c.  The exact aggregate keeps
    one frequency per distinct count value, merged map-side; lemma counts
    are heavy-tailed, so there are far fewer distinct counts than lemmas.
    With ``relative_error``, Spark's quantile sketch, whose rank error is
    relative_error * lemmas.
    """
    if relative_error is None:
        lo = F.expr(f"percentile_disc({float(low)}) WITHIN GROUP (ORDER BY count)")
        hi = F.expr(f"percentile_disc({float(high)}) WITHIN GROUP (ORDER BY count)")
    else:
        accuracy = max(1, int(round(1.0 / relative_error)))
        sketch = F.percentile_approx("count", [float(low), float(high)], accuracy)
        lo, hi = sketch[0], sketch[1]
    return freq.agg(lo.cast("bigint").alias("lo"), hi.cast("bigint").alias("hi"),
                    F.count("*").alias("lemmas"))


def in_band(count: Column, cutoffs: DataFrame) -> Column:
    """lo < count < hi, both strict, with the cutoffs as a one-row scalar subquery."""
    bounds = cutoffs.select(F.struct("lo", "hi")).scalar()
    return (count > bounds.getField("lo")) & (count < bounds.getField("hi"))


def frequency_band(freq: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Lemmas whose count lies strictly between the cutoffs."""
    return freq.where(in_band(F.col("count"), cutoffs)).select("lemma", "count")


def retention(freq: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """One row: lemmas kept by the band, all lemmas, and the kept percentage."""
    kept = F.count_if(F.coalesce(in_band(F.col("count"), cutoffs), F.lit(False)))
    total = F.count("*")
    return freq.agg(kept.alias("kept"), total.alias("total")) \
        .select("kept", "total", percent(F.col("kept"), F.col("total")).alias("pct"))


def keep_lemmas(filtered: DataFrame, band: DataFrame) -> DataFrame:
    """Every filtered token whose lemma is in the band, as (text_id, lemma); repeats kept."""
    return filtered.join(band.select("lemma"), "lemma", "left_semi").select("text_id", "lemma")


def article_lemma_counts(rows: DataFrame) -> DataFrame:
    """(text_id, lemma, n): occurrences per article and lemma, combined map-side.

    Far smaller than the token rows; both the corpus-wide lemma counts and
    the bags derive from it, so a job scans the tokens once.
    """
    return rows.groupBy("text_id", "lemma").agg(F.count("*").alias("n"))


def frequencies_from_counts(counts: DataFrame) -> DataFrame:
    """Corpus-wide (lemma, count) from per-article counts."""
    return counts.groupBy("lemma").agg(F.sum("n").alias("count"))


def bags_from_counts(counts: DataFrame) -> DataFrame:
    """One sorted bag per article, expanded from its (lemma, n) counts."""
    sorted_counts = F.array_sort(F.collect_list(F.struct("lemma", "n")))
    expanded = F.flatten(F.transform(sorted_counts, lambda e: F.array_repeat(e["lemma"], e["n"].cast("int"))))
    return counts.groupBy("text_id").agg(expanded.alias("lemmas"))


def lemma_bags(kept: DataFrame) -> DataFrame:
    """One row per article: all its kept lemmas, sorted by code point, duplicates kept.

    Occurrences are first counted per (article, lemma), combining map-side,
    so even an article holding a third of all tokens ships one row per
    distinct lemma and task; the bag is expanded from the sorted counts.
    """
    return bags_from_counts(article_lemma_counts(kept))


def bags_in_band(filtered: DataFrame, band: DataFrame) -> DataFrame:
    """The bags of ``lemma_bags(keep_lemmas(filtered, band))``, from per-article counts.

    The band's semi join is written after the (article, lemma) count.  Its
    key is a grouping column, so the optimizer may move it below the count
    into the token scan; there adaptive execution measures the band and
    broadcasts it when small, and otherwise shuffles both sides by lemma
    with skewed partitions split.
    """
    kept_counts = article_lemma_counts(filtered).join(band.select("lemma"), "lemma", "left_semi")
    return bags_from_counts(kept_counts)


def top_lemmas(freq: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent lemmas, ties broken by lemma, with their rank."""
    order = [F.desc("count"), F.asc("lemma")]
    top = freq.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "lemma", "count")


def stopword_count(stop_list: DataFrame) -> DataFrame:
    """Entries of the stop list as read, and how many distinct strings they hold."""
    return stop_list.agg(F.count("*").alias("entries"),
                         F.count_distinct("lemma").alias("distinct_entries"))


def distinct_lemma_count(valid: DataFrame, stop_list: DataFrame, low: float = LOW_QUANTILE,
                         high: float = HIGH_QUANTILE) -> DataFrame:
    """Distinct lemmas before filtering, after filtering, and inside the band.

    One aggregation by lemma over the valid tokens serves all three: each
    lemma carries its total and its tag-filtered occurrence counts.
    """
    per_lemma = valid.groupBy("lemma").agg(
        F.count_if(tag_allowed("pos")).alias("count"))
    filtered = drop_stopwords(per_lemma.where(F.col("count") > 0), stop_list)
    cutoffs = frequency_cutoffs(filtered, low, high)
    return per_lemma.agg(F.count("*").alias("valid_lemmas")).select(
        "valid_lemmas",
        filtered.select(F.count("*")).scalar().alias("filtered_lemmas"),
        filtered.where(in_band(F.col("count"), cutoffs)).select(F.count("*")).scalar()
        .alias("band_lemmas"),
    )


def distinct_lemmas_approx(valid: DataFrame, stop_list: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct lemmas before and after filtering, in one scan.

    A lemma passes the filters when one of its tokens has an allowed tag and
    the lemma is not listed; the stop list is a broadcast flag column here so
    both estimates come from the same pass over the tokens.
    """
    stop = broadcast_if_small(stop_list.select("lemma").distinct().withColumn("listed", F.lit(True)))
    flagged = valid.join(stop, "lemma", "left")
    passes = tag_allowed("pos") & F.col("listed").isNull()
    return flagged.agg(
        F.approx_count_distinct("lemma", rsd).alias("valid_lemmas"),
        F.approx_count_distinct(F.when(passes, F.col("lemma")), rsd).alias("filtered_lemmas"),
    )
