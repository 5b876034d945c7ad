"""Client enrichment jobs, checked against SQL and against made-up lookups."""

from __future__ import annotations

import pandas as pd
import pytest
from table_rows import duckdb_over, normalize

from pieceledger.functions.json_values import parse_body
from pieceledger.operators import clients, deals
from pieceledger.plans import client_addresses as ca

CHECKED = [(name[: -len("_SQL")].lower(), getattr(ca, name)) for name in dir(ca) if name.endswith("_SQL")]


@pytest.mark.parametrize("query,sql", CHECKED, ids=[q for q, _ in CHECKED])
def test_matches_sql(spark, tables_dir, query, sql):
    got = normalize(getattr(ca, query)(spark, tables_dir).collect())
    want = normalize(duckdb_over(tables_dir).execute(sql).fetchall())
    assert got == want


def test_lookup_failures_stay_rows(spark, tmp_path):
    # Made-up client ids: even ids resolve, ids ending in 3 raise inside the resolver batch.
    def resolver(requests: pd.DataFrame) -> pd.DataFrame:
        out = []
        for c in requests["client"]:
            n = int(c[2:])
            if n % 10 == 3:
                raise RuntimeError("service unavailable")
            out.append((f"f1addr{n}", None) if n % 2 == 0 else (None, "actor not found"))
        return pd.DataFrame(out, columns=["client_address", "error"])

    wanted = spark.createDataFrame([(f"f0{n}",) for n in range(40)], "client string")
    replies = clients.record_replies(
        clients.lookup_client_addresses(wanted, resolver, 4), str(tmp_path / "replies")
    )
    rows = {r.client: (r.client_address, r.error) for r in replies.collect()}
    assert len(rows) == 40
    resolved = {r.client for r in clients.resolved_from_replies(replies).collect()}
    assert all(rows[c][1] is not None for c in rows if c not in resolved)
    assert resolved <= {f"f0{n}" for n in range(0, 40, 2)}


def test_append_never_changes_existing(spark, tmp_path):
    path = str(tmp_path / "mapping")
    spark.createDataFrame([("f01", "f1old")], "client string, client_address string").write.parquet(path)
    resolved = spark.createDataFrame(
        [("f01", "f1new"), ("f02", "f1two"), ("f02", "f1two")], "client string, client_address string"
    )
    ca.append_to_mapping(spark, path, resolved)
    ca.append_to_mapping(spark, path, resolved)
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [("f01", "f1old"), ("f02", "f1two")]


def test_bodies_are_parsed_once_for_their_client(spark, capsys):
    # Made-up bodies: a client, a client that is no text, and text that is no JSON.
    members = spark.createDataFrame([('{"Proposal":{"Client":"f01"}}',), ('{"Proposal":{"Client":1}}',), ("{",)], "body string")
    found = deals.incoming_clients(members)
    assert [r.client for r in found.collect()] == ["f01"]
    members.select(parse_body("body")).explain()
    once = capsys.readouterr().out.lower().count("json")
    found.explain()
    assert capsys.readouterr().out.lower().count("json") == once > 0
