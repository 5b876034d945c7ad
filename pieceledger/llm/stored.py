"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pieceledger.session import scratch_folder

#: Spark's own limit; beyond it a bucket holds several groups' rows.
MOST_BUCKETS = 100_000
#: Lets Spark drop a query's shuffle files when it ends; what was stored does not need them.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _cleaned_up(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_UP, before)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made with ``scratch_folder`` and that no later step reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, purpose: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder, or to ``path`` there, and read it back.

    This cuts the lineage: a lost executor costs a re-read of the shared
    files, never a new run of the steps before.
    """
    path = path or scratch_folder(df.sparkSession, purpose)
    with _cleaned_up(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_fields(schema: StructType, ddl: str) -> StructType:
    """A new schema with more fields at its end."""
    return StructType([*schema.fields, *StructType.fromDDL(ddl).fields])


def stored_by(df: DataFrame, key: str, groups: int, purpose: str) -> DataFrame:
    """Like ``stored``, with the rows of equal ``key`` in one of ``groups`` buckets.

    Later groupings and joins by ``key`` read each bucket where it lies and only
    shuffle what they bring to it.  The entry in the catalog is dropped at once;
    the files stay in the shared folder.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    name = "rows_" + path.rsplit("-", 1)[1]
    with _cleaned_up(spark):
        df.write.option("path", path).option("compression", "zstd").bucketBy(min(max(1, groups), MOST_BUCKETS), key).sortBy(key).saveAsTable(name)
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return rows
