"""The command-line runner stores a job's result and refuses to overwrite it."""

from __future__ import annotations

import os

import pytest

from pieceledger.plans import run_job, stored_state


def test_runner_writes_result(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "out")
    run_job.main(["duplicate_deals_per_sp", "--tables", base, "--out", out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in stored_state.duplicate_deals_per_sp(spark, base).collect())
    with pytest.raises(Exception):
        run_job.main(["duplicate_deals_per_sp", "--tables", base, "--out", out])


def test_runner_lists_only_jobs():
    names = set(run_job.jobs())
    assert {"duplicate_deals_per_cid", "deal_state_history", "approx_client_overlap"} <= names
    assert "append_to_mapping" not in names and "copy_mapping" not in names


def test_runner_passes_as_of(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "out")
    run_job.main(["active_deals", "--tables", base, "--out", out, "--as-of", "2990000"])
    assert spark.read.parquet(out).count() == stored_state.active_deals(spark, base, 2_990_000).count()


def test_current_epoch():
    from pieceledger.functions.epochs import current_epoch

    assert current_epoch(1598306400 + 30 * 7 + 29) == 7


def test_runner_stores_reports_once(spark, data_root, tmp_path):
    arguments = ["store_duplicate_reports", "--tables", os.path.join(data_root, "sf0.01"), "--out", str(tmp_path)]
    run_job.main(arguments)
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    run_job.main([*arguments, "--as-of", "3100000"])
    assert before and before == {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
