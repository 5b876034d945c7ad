"""The parallel snapshot scan on small made-up files with awkward content."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from pieceledger.sources.snapshot_file import SplitStart, _cut, read_snapshot

# Made-up members: labels that look like JSON structure, escapes, non-ASCII text.
MEMBERS = {
    "12": {"Proposal": {"Label": '}},"', "PieceCID": {"/": "b"}}, "State": {"A": [1, {"b": '\\"q,'}]}},
    "7": {"State": {"S": 1}, "Proposal": {"Label": '","9":{"Proposal":{ , \n\t'}},
    'x"y': [],
    "3": "plain, text \\",
    "12 ": {"Proposal": {"Label": "Ünïcode ✓ עברית"}},
}


def _scan(spark, path):
    return [(r.position, r.deal_key, json.loads(r.value)) for r in read_snapshot(spark, path).orderBy("position").collect()]


@pytest.mark.parametrize("indent", [None, 2])
def test_members_in_file_order(spark, tmp_path, indent):
    path = tmp_path / "s.json"
    path.write_text(json.dumps(MEMBERS, indent=indent, ensure_ascii=False), encoding="utf-8")
    assert _scan(spark, str(path)) == [(i, k, v) for i, (k, v) in enumerate(MEMBERS.items())]


def test_split_size_does_not_matter(spark, tmp_path):
    path = tmp_path / "s.json"
    path.write_text(json.dumps(MEMBERS, ensure_ascii=False), encoding="utf-8")
    want = _scan(spark, str(path))
    small = SparkSession.builder.getOrCreate()
    small.conf.set("spark.sql.files.maxPartitionBytes", "37")
    try:
        assert _scan(small, str(path)) == want
    finally:
        small.conf.unset("spark.sql.files.maxPartitionBytes")


def test_members_inside_a_split_are_cut_there():
    """Only the pieces at the ends of a split are left to be joined with those of other splits."""
    texts = ['2]}', '"b":{"x":"}', '"}', '"c":3', '"d":[1']  # the middle of a made-up file
    batches = [
        pa.RecordBatch.from_pydict({"value": [f"{t}," for t in part], "file": ["f"] * len(part), "block": [64] * len(part)})
        for part in (texts[:2], texts[2:])
    ]
    start = SplitStart(in_string=False, depth=3, members=1, first=False, last=False)
    rows = [r for batch in _cut(iter(batches), {("f", 64): start}) for r in batch.to_pylist()]
    assert [(r["member"], r["whole"], r["text"]) for r in rows] == [
        (0, False, '2]},'), (1, True, '"b":{"x":"},"},'), (2, True, '"c":3,'), (3, False, '"d":[1,'),
    ]


def test_empty_object(spark, tmp_path):
    path = tmp_path / "e.json"
    path.write_text(" {\n} \n")
    assert _scan(spark, str(path)) == []


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(Exception):
        read_snapshot(spark, str(tmp_path / "absent.json"))


def test_every_cut_raises(spark, tmp_path):
    text = json.dumps({"1": {"Proposal": {"Label": "a,}"}}, "2": {"State": [1, 2]}})
    for cut in range(0, len(text)):
        path = tmp_path / f"cut{cut}.json"
        path.write_text(text[:cut])
        with pytest.raises(ValueError):
            read_snapshot(spark, str(path))
