"""Exact de-duplication with keyed streaming state.

Texts are equal when they are identical after removing white space.  A
streaming aggregation keeps, for every digest of the run, the stable identifier
of the copy to keep, where its content lies, and the number of copies.  The
state lives in RocksDB on disk, never expires during the run, and is checkpointed to
the shared folder, so a lost executor goes on from the last batch.  Every call starts
with an empty state.  A digest that
is hit more than once is never trusted alone: the full bytes of all its texts
are compared, and texts that only share the digest are separated again.

Rows with a null text count as empty texts.  Repeated rows (same id, same
text) are copies of each other and share one decision.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pieceledger.llm.key_filter import likely_partners
from pieceledger.llm.stored import stored
from pieceledger.session import scratch_folder

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def without_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _better_first() -> Column:
    """Orders copies: longest original text first, then the smallest id."""
    return F.struct((-F.col("chars")).alias("shorter"), F.col("id").isNull().alias("no_id"), F.col("id"), F.col("content_file"))


def _seen_digests(entries: DataFrame, batch_files: int) -> DataFrame:
    """Feed the entries through the keyed state; one row per digest: the copy to keep and the number of copies."""
    spark = entries.sparkSession
    folder = scratch_folder(spark, "seen-texts")
    entries.write.parquet(f"{folder}/entries")
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # many small stores must not reserve disk
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))

    state = (
        session.readStream.schema(entries.schema).option("maxFilesPerTrigger", batch_files).parquet(f"{folder}/entries")
        .groupBy("digest").agg(F.min(_better_first()).alias("best"), F.count("*").alias("copies"))
    )

    def keep_batch(updated: DataFrame, batch: int) -> None:
        updated.write.mode("overwrite").parquet(f"{folder}/updates/batch={batch}")  # a replayed batch replaces itself

    query = (
        state.writeStream.outputMode("update").foreachBatch(keep_batch)
        .option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if entries.limit(1).count() == 0:
        return spark.createDataFrame([], state.schema)
    updates = spark.read.schema(state.schema).parquet(f"{folder}/updates/batch=*")
    latest = updates.groupBy("digest").agg(F.max_by(F.struct("best", "copies"), "copies").alias("last"))
    return latest.select("digest", "last.*")


def _shared_digest_only(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Digests whose texts differ in their full bytes.

    Equal texts have an equal least and greatest text, which partial
    aggregation finds without bringing the copies of one text together.
    """
    hits = likely_partners(texts, repeated, "digest")
    return (
        hits.groupBy("digest").agg(F.min("norm").alias("least"), F.max("norm").alias("greatest"))
        .filter(F.col("least") != F.col("greatest")).select("digest")
    )


def find_exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
    batch_files: int = 10_000,
) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most characters stays, then the one with
    the smallest id.  An empty table gives an empty result.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    norm = without_space(F.col("text"))
    entries = source.select(
        "id", digest(norm).alias("digest"), F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
        F.input_file_name().alias("content_file"), *([] if digest is sha256 else [sha256(norm).alias("sha")]),
    )
    entries = stored(entries, "text-entries")
    seen = stored(_seen_digests(entries, batch_files), "text-groups")
    repeated = seen.filter("copies > 1")
    texts = source.select("id", "text", norm.alias("norm")).withColumn("digest", digest(F.col("norm")))
    mixed = stored(_shared_digest_only(texts, repeated), "shared-digests")

    sha = F.col("digest") if digest is sha256 else F.col("sha")
    groups = repeated.select("digest", F.col("best.id").alias("best_id"), "copies")
    clean = entries if mixed.isEmpty() else entries.join(mixed, "digest", "left_anti")
    result = clean.join(groups, "digest", "left").select(
        "id", F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"), sha.alias("text_sha256"),
    )
    if not mixed.isEmpty():
        rows = texts.join(mixed, "digest").withColumns({"chars": F.coalesce(F.length("text"), F.lit(0)), "content_file": F.lit("")})
        exact = rows.groupBy("norm").agg(F.min(_better_first()).alias("best"), F.count("*").alias("copies"))
        result = result.unionByName(
            rows.select("id", "norm").join(exact, "norm")
            .select("id", F.col("best.id").alias("keep_id"), F.col("copies").alias("group_size"), sha256(F.col("norm")).alias("text_sha256"))
        )
    return result.select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
