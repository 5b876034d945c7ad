"""A folder of tables kept by the import jobs: versioned state, mapping, quarantine.

Layout under one root folder (any Hadoop file system):

- ``state/v=<n>/``: one complete copy of the deal state per committed version.
  A version is committed when Spark's ``_SUCCESS`` marker is present; readers
  take the highest committed version, so a half-written one is never read,
  and a writer always picks a number above every existing folder, so the
  version being read is never overwritten.
- ``ranged_state/``: the state of the regular run and of the stream, which rewrite only
  what changed (see ``ranged_state``).
- ``client_mapping/``: the append-only client address table.
- ``quarantine/snapshot_id=<k>/``: rejected members, one partition per snapshot.
- ``landed/snapshot_id=<k>/``: accepted members as typed rows.
- ``lookups/<run>/``: the requests of one lookup run and every reply, written once.
- ``reports/<name>/``: stored reports.

One writer at a time is assumed, as for any table without a transaction log.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from pieceledger.config import CLIENT_MAPPING_SCHEMA, DEAL_COLUMNS, DEAL_SCHEMA

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()]


def partitions(spark: SparkSession, path: str, column: str) -> list[int]:
    """The values of a table's whole-number partition column, by its folders."""
    return sorted(int(name.split("=", 1)[1]) for name in _children(spark, path) if name.startswith(f"{column}="))


def versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the ``v=<n>`` folders under ``folder``, committed or not."""
    return sorted(int(m.group(1)) for name in _children(spark, folder) if (m := _VERSION.match(name)))


def latest_committed(spark: SparkSession, folder: str) -> str | None:
    """Path of the highest committed ``v=<n>`` folder, or None."""
    done = [v for v in versions(spark, folder) if committed(spark, f"{folder}/v={v}")]
    return f"{folder}/v={done[-1]}" if done else None


def commit_next(df: DataFrame, folder: str) -> int:
    """Write ``df`` as ``v=<n>`` with n above every existing version folder."""
    existing = versions(df.sparkSession, folder)
    version = (existing[-1] + 1) if existing else 0
    df.write.mode("errorifexists").parquet(f"{folder}/v={version}")
    return version


def replace_partition(rows: DataFrame, path: str, column: str, value: int) -> None:
    """Make ``rows`` the whole partition ``column=value`` of the table at ``path``, also when there are none."""
    rows.drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Paths
    @property
    def state_dir(self) -> str:
        return f"{self.root}/state"

    @property
    def ranged_state_path(self) -> str:
        return f"{self.root}/ranged_state"

    @property
    def mapping_path(self) -> str:
        return f"{self.root}/client_mapping"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def landing_path(self) -> str:
        return f"{self.root}/landed"

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def lookup_path(self, run: str | None = None) -> str:
        """Where the requests and replies of a lookup run are kept; without a name, a new run."""
        return f"{self.root}/lookups/run-{run or uuid.uuid4().hex}"

    # Versions
    def latest_version(self) -> int | None:
        path = latest_committed(self.spark, self.state_dir)
        return None if path is None else int(path.rsplit("=", 1)[1])

    def read_state(self) -> DataFrame:
        path = latest_committed(self.spark, self.state_dir)
        if path is None:
            raise FileNotFoundError(f"no committed state under {self.state_dir}")
        return self.spark.read.schema(DEAL_SCHEMA).parquet(path).select(*DEAL_COLUMNS)

    def commit_state(self, state: DataFrame) -> int:
        """Write ``state`` as a new version numbered above every existing folder."""
        return commit_next(state.select(*DEAL_COLUMNS), self.state_dir)

    def read_mapping(self) -> DataFrame:
        return self.spark.read.schema(CLIENT_MAPPING_SCHEMA).parquet(self.mapping_path)

    # Creation
    def bootstrap(self, initial_state: DataFrame | None = None, initial_mapping: DataFrame | None = None) -> None:
        """Create the state and mapping tables when absent; existing data is left alone."""
        if self.latest_version() is None:
            state = initial_state if initial_state is not None else self.spark.createDataFrame([], DEAL_SCHEMA)
            self.commit_state(state)
        self.bootstrap_mapping(initial_mapping)

    def bootstrap_mapping(self, initial_mapping: DataFrame | None = None) -> None:
        """Create the mapping table when absent."""
        if not committed(self.spark, self.mapping_path):
            mapping = initial_mapping if initial_mapping is not None else self.spark.createDataFrame(
                [], CLIENT_MAPPING_SCHEMA
            )
            if exists(self.spark, self.mapping_path):  # a first write was stopped half-way; add what it left out
                mapping = mapping.join(self.read_mapping().select("client"), "client", "left_anti")
            mapping.select("client", "client_address").write.mode("append").parquet(self.mapping_path)
