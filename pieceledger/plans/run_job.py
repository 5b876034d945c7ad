"""Run one job over a folder of tables and store its result.

    spark-submit --py-files pieceledger.zip pieceledger/plans/run_job.py \
        duplicate_deals_per_cid --tables /data/tables --out /reports/dup_per_cid

The result is written as Parquet and never over an existing folder.  Jobs in
``TABLE_JOBS`` keep their own layout under the folder: ``store_duplicate_reports``
leaves reports that are already stored unchanged, and ``land_snapshots`` replaces
the snapshots it lands again.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from pieceledger.config import DEFAULT_AS_OF_EPOCH
from pieceledger.functions.epochs import epoch_argument
from pieceledger.plans import client_addresses, content_spread, estimates, snapshot_history, snapshot_members, stored_state, table_writes
from pieceledger.sources import tables

MODULES = [stored_state, content_spread, snapshot_members, snapshot_history, client_addresses, estimates]


def store_duplicate_reports(spark: SparkSession, base: str, out: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> None:
    """The three duplicate reports, one table each, unless stored before."""
    table_writes.refresh_reports(tables.deal_state(spark, base), out, as_of_epoch)


def store_clustered_deals(spark: SparkSession, base: str, out: str) -> None:
    """The deal state laid out for lookups by piece, client or provider."""
    table_writes.write_clustered(tables.deal_state(spark, base), out)


def land_snapshots(spark: SparkSession, base: str, out: str) -> None:
    """Typed members in ``deals`` and rejected ones, with the reason, in ``quarantine``."""
    table_writes.land_snapshots(tables.snapshot_members(spark, base), f"{out}/deals", f"{out}/quarantine")


TABLE_JOBS = {job.__name__: job for job in (store_duplicate_reports, store_clustered_deals, land_snapshots)}


def _is_job(fn) -> bool:
    """A job takes (spark, base) and returns a DataFrame; helpers of other shapes are skipped."""
    try:
        sig = inspect.signature(fn)
    except (TypeError, ValueError):
        return False
    names = list(sig.parameters)
    return names[:2] == ["spark", "base"] and sig.return_annotation in ("DataFrame", DataFrame)


def jobs() -> dict:
    """Every public job of the plan modules."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__ and _is_job(fn):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs() | TABLE_JOBS
    parser = argparse.ArgumentParser(description="Run one pieceledger job and store its result as Parquet.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", required=True, help="Folder holding the input tables")
    parser.add_argument("--out", required=True, help="Folder to write the result to (must not exist, except for jobs that add to their tables)")
    parser.add_argument(
        "--as-of",
        type=epoch_argument,
        help="As-of epoch for jobs that take one: a number, or 'now' for the current epoch",
    )
    args = parser.parse_args(argv)
    from pieceledger.session import build_session

    job = available[args.job]
    kwargs = {}
    if args.as_of is not None:
        if "as_of_epoch" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no as-of epoch")
        kwargs["as_of_epoch"] = args.as_of
    spark = build_session(f"pieceledger-{args.job}")
    if args.job in TABLE_JOBS:
        job(spark, args.tables, args.out, **kwargs)
        return
    job(spark, args.tables, **kwargs).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
