"""Reading the text tables, and stage tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.plans.models import file_system
from topiclens.session import new_scratch_dir

#: Characters that end a word: blank, tab, newline, vertical tab, form feed, return.
WORD_BREAKS = " \t\n\x0b\x0c\r"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This cuts the lineage, so a lost executor costs one task and not the
    whole history, and gives Catalyst the table's size for its joins.
    """
    return _written(df, new_scratch_dir(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write and reread a table; the shuffle files it came from are deleted, as nothing reads them again."""
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


class RoundTables:
    """Stage tables that only one round of a loop needs."""

    def __init__(self) -> None:
        self.paths: list[str] = []

    def staged(self, df: DataFrame, name: str) -> DataFrame:
        self.paths.append(new_scratch_dir(df.sparkSession, name))
        return _written(df, self.paths[-1])

    def drop(self, spark: SparkSession) -> None:
        for path in self.paths:
            fs, folder = file_system(spark, path)
            fs.delete(folder, True)
        self.paths = []


def texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The two columns that most operators need, a null text as the empty one."""
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))


def slices(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose strings hold at most ``most`` bytes, or one row each."""
    start, held = 0, 0
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    for row, length in enumerate(lengths):
        if held + length > most and row > start:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length
    if len(lengths) > start:
        yield batch.slice(start)
