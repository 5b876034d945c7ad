"""Merge deals into a relational database table, with the stored-state conflict rule.

The rows are written by Spark's JDBC writer into a staging table, in
multi-row batches of ``batch_size`` (the last batch may be shorter), from as
many tasks as the DataFrame has partitions.  One statement then merges the
staging table into the target on the database side: new deal ids are
inserted whole, known ids change only the three state columns.  Replaying
the same rows changes nothing.  Text a relational text column cannot hold
(a NUL character) is rejected before anything is written.

This module needs a reachable database and its JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pieceledger.config import DEAL_COLUMNS, STATE_COLUMNS

TEXT_COLUMNS = ["piece_cid", "client", "provider", "label"]


def storable_text() -> Column:
    """True when no text column holds a NUL character."""
    ok = F.lit(True)
    for c in TEXT_COLUMNS:
        ok = ok & ~F.col(c).contains(chr(0))
    return ok


def split_storable(deals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows the database can store, rows it would refuse with a reason)."""
    ok = storable_text()
    rejected = deals.filter(~ok).select("deal_id", F.lit("text holds a NUL character").alias("reject_reason"))
    return deals.filter(ok), rejected


def merge_statement(target: str, staging: str, dialect: str = "merge") -> str:
    """The database-side upsert from ``staging`` into ``target``.

    ``merge`` is the SQL-standard MERGE; ``on_conflict`` is PostgreSQL's
    INSERT ... ON CONFLICT, which needs a unique key on deal_id.
    """
    cols = ", ".join(DEAL_COLUMNS)
    if dialect == "merge":
        sets = ", ".join(f"{c} = s.{c}" for c in STATE_COLUMNS)
        values = ", ".join(f"s.{c}" for c in DEAL_COLUMNS)
        return (
            f"MERGE INTO {target} t USING {staging} s ON t.deal_id = s.deal_id "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"
        )
    if dialect == "on_conflict":
        sets = ", ".join(f"{c} = EXCLUDED.{c}" for c in STATE_COLUMNS)
        return (
            f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
            f"ON CONFLICT (deal_id) DO UPDATE SET {sets}"
        )
    raise ValueError(f"unknown dialect {dialect!r}")


def upsert_to_database(
    deals: DataFrame,
    url: str,
    target: str,
    properties: dict[str, str],
    batch_size: int = 100,
    dialect: str = "merge",
) -> DataFrame:
    """Merge one row per deal_id into ``target``; returns the rejected rows.

    ``deals`` must hold one row per deal_id (collapse repeated keys first).
    """
    spark = deals.sparkSession
    storable, rejected = split_storable(deals.select(*DEAL_COLUMNS))
    staging = f"{target}_staging"
    (
        storable.write.mode("overwrite")
        .option("batchsize", str(int(batch_size)))
        .option("truncate", "true")
        .jdbc(url, staging, properties=properties)
    )
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        statement.executeUpdate(merge_statement(target, staging, dialect))
        connection.commit()
        statement.close()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()
    return rejected
