"""A table with one row per key, updated batch by batch.

Rows lie in buckets.  A batch rewrites the buckets that it touches, in a
folder of its own, and then stores a short list that says for every bucket
which batch wrote it last.  The newest list is the table.  A reader never sees
half a batch, a batch that is run again after a failure changes nothing, and
what a batch costs follows from the buckets it touches and not from the
table's age.  Folders that the newest list doesn't name may be deleted once no
reader uses an older list.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.plans.models import file_system

BUCKETS = 64
#: Articles with neighbouring ids arrive together, so blocks of them share a bucket.
IDS_PER_BLOCK = 4096


def article_bucket(text_id: str = "text_id", buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.floor(F.col(text_id) / IDS_PER_BLOCK)), F.lit(buckets)).cast("int")


def key_bucket(*keys: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _lists(spark: SparkSession, table: str) -> dict[int, str]:
    """The path of each finished batch's list."""
    fs, folder = file_system(spark, f"{table}/lists")
    paths = [str(s.getPath()) for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return {int(m[1]): path for path in paths if (m := re.search(r"/(\d+)\.json$", path))}


def _owners(spark: SparkSession, path: str) -> dict[int, int]:
    """For each bucket, the batch that wrote it last."""
    text = "".join(r.value for r in spark.read.text(path).collect())  # BUCKETS short entries
    return {int(bucket): batch for bucket, batch in json.loads(text).items()}


def _read(spark: SparkSession, table: str, owners: dict[int, int], schema: str) -> DataFrame:
    folders = [f"{table}/data/{batch}/bucket={bucket}" for bucket, batch in sorted(owners.items())]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table after the last finished batch; empty before the first."""
    lists = _lists(spark, table)
    return _read(spark, table, _owners(spark, lists[max(lists)]) if lists else {}, schema)


def merge_batch(changes: DataFrame, table: str, batch_id: int, keys: list[str], bucket: Column, schema: str) -> None:
    """Put ``changes`` (one row per key) into the table in place of the rows with the same keys."""
    spark = changes.sparkSession
    lists = _lists(spark, table)
    if batch_id in lists:
        return
    arrived = f"{table}/arrived/{batch_id}"
    changes.withColumn("bucket", bucket).write.mode("overwrite").parquet(arrived)
    new = spark.read.schema(f"{schema}, bucket int").parquet(arrived)
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]  # BUCKETS rows at most
    owners = _owners(spark, lists[max(lists)]) if lists else {}
    if not touched:
        return _list(spark, table, batch_id, owners)
    kept = _read(spark, table, {b: v for b, v in owners.items() if b in touched}, schema)
    merged = kept.join(new.select(*keys), keys, "left_anti").withColumn("bucket", bucket).unionByName(new)
    _finish(merged, table, batch_id, owners | dict.fromkeys(touched, batch_id))


def summarise_batch(spark: SparkSession, source: str, source_schema: str, bucket: Column,
                    summary: Callable[[DataFrame], DataFrame], table: str, batch_id: int) -> None:
    """Bring ``table``, which sums up each bucket of the keyed table ``source``, up to date with a batch.

    ``summary`` gets the rows of the buckets that the batch changed, with
    their ``bucket``, and returns what to store for each of them.  The buckets
    are summed anew, so a replaced row leaves nothing behind.
    """
    done, lists = _lists(spark, source), _lists(spark, table)
    if batch_id in lists or batch_id not in done:
        return
    changed = {b: v for b, v in _owners(spark, done[batch_id]).items() if v == batch_id}
    owners = _owners(spark, lists[max(lists)]) if lists else {}
    if not changed:
        return _list(spark, table, batch_id, owners)
    rows = _read(spark, source, changed, source_schema).withColumn("bucket", bucket)
    _finish(summary(rows), table, batch_id, owners | changed)


def _finish(rows: DataFrame, table: str, batch_id: int, owners: dict[int, int]) -> None:
    """Write the buckets of a batch and then the list that makes them part of the table."""
    rows.repartition(BUCKETS, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/data/{batch_id}")
    _list(rows.sparkSession, table, batch_id, owners)


def _list(spark: SparkSession, table: str, batch_id: int, owners: dict[int, int]) -> None:
    """Finish a batch by storing which one wrote each bucket last."""
    fs, unfinished = file_system(spark, f"{table}/lists/{batch_id}.unfinished")
    out = fs.create(unfinished, True)
    out.write(json.dumps(owners).encode())
    out.close()
    if not fs.rename(unfinished, file_system(spark, f"{table}/lists/{batch_id}.json")[1]):
        raise OSError(f"batch {batch_id} of {table} could not be finished")
