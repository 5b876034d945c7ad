"""Parallel scan of snapshot files whose top level is one huge JSON object.

A snapshot file is ``{"<deal id>": {...deal...}, "<deal id>": {...}, ...}``:
a single JSON value that can be tens of gigabytes, so it must be read in
splits, by many tasks, without ever holding it whole.

The file is read as text records separated by commas.  Hadoop's record
reader keeps records whole across split boundaries, and a comma byte never
occurs inside a multi-byte UTF-8 character, so the records joined with
commas are exactly the file.  A comma ends a member exactly when it lies
outside every string at nesting depth 1.  Whether it does depends on all text
before it, so the file is read twice, each time in order within a split:

- The first pass sums up every split: its quotes, its change of depth and how
  many records start at which depth, once for a split that starts inside a string and
  once for one that does not.  From these sums, one row per split, follows
  how each split really starts.
- The second pass cuts the splits into members.  Only members that lie
  across splits are then grouped and joined together.

A missing file, an empty file, or one cut short anywhere (open strings,
unclosed braces, a member that is not ``"key": value``, a value that is not
valid JSON) raises ``ValueError`` before any row is returned.  The result
does not depend on how the file is split.  A compressed file (``.zst``,
``.gz``, ...) is decompressed by Spark's codecs, one task per file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pieceledger.functions.json_values import parse_body
from pieceledger.session import scratch_folder

_KEY = r'(?s)\A\s*("[^"\\]*+(?:\\.[^"\\]*+)*+")\s*:'
_SPACE = " \t\n\x0b\f\r"
_SPLITS_AT_LEAST = "spark.sql.files.minPartitionNum"

#: What a byte adds to the nesting depth.
_DEPTH = np.zeros(256, np.int8)
_DEPTH[list(b"{[")] = 1
_DEPTH[list(b"}]")] = -1

_SUMS = (
    "file string, block bigint, opens boolean, closes boolean, quotes bigint, "
    "change array<bigint>, starts array<map<bigint,bigint>>"
)
_PIECES = "file string, member bigint, block bigint, whole boolean, text string"


class SplitStart(NamedTuple):
    """How a split starts: inside a string or not, its depth, the members begun before it, and its place in the file."""

    in_string: bool
    depth: int
    members: int
    first: bool
    last: bool


@contextmanager
def _same_splits(spark: SparkSession) -> Iterator[None]:
    """Both passes see the same splits, also when executors come or go between them."""
    before = spark.conf.get(_SPLITS_AT_LEAST, None)
    spark.conf.set(_SPLITS_AT_LEAST, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SPLITS_AT_LEAST)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], bytes, np.ndarray]]:
    """For stretches of records of one split: the split, their text, and where each record starts in it (and the end)."""
    for batch in batches:
        files, blocks = pc.run_end_encode(batch.column("file")), batch.column("block").to_numpy()
        ends = np.union1d(files.run_ends.to_numpy(), np.flatnonzero(np.diff(blocks)) + 1)
        value = batch.column("value").cast(pa.binary())
        bounds = np.frombuffer(value.buffers()[1], np.int32)[value.offset : value.offset + len(value) + 1]
        begin = 0
        for end in ends:
            text = value.buffers()[2][int(bounds[begin]) : int(bounds[end])].to_pybytes()
            yield (batch.column("file")[begin].as_py(), int(blocks[begin])), text, bounds[begin : end + 1] - bounds[begin]
            begin = end


def _quotes_and_depths(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For every byte the parity of quotes up to it, and what it adds to the depth if it lies outside strings."""
    if b"\\" in text:
        text = re.sub(rb"(?s)\\.", b"  ", text)  # an escaped quote ends no string
    codes = np.frombuffer(text, np.uint8)
    return np.cumsum(codes == ord('"'), dtype=np.uint8) & 1, _DEPTH[codes]


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per split: its sums when it starts outside a string, and when it starts inside one."""
    split, sums = None, {}

    def row() -> pa.RecordBatch:
        starts = [list(c.items()) for c in sums["starts"]]
        values = [*split, sums["opens"], sums["closes"], sums["quotes"], sums["change"], starts]
        types = [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.map_(pa.int64(), pa.int64()))]
        names = ["file", "block", "opens", "closes", "quotes", "change", "starts"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)

    for now, text, bounds in _runs(batches):
        if now != split:
            if split is not None:
                yield row()
            split = now
            sums = {"opens": re.match(rb"\s*\{", text) is not None, "quotes": 0, "change": [0, 0], "starts": [Counter(), Counter()]}
        sums["closes"] = re.search(rb"\}\s*\Z", text[bounds[-2] : -1]) is not None
        parity, depth = _quotes_and_depths(text)
        in_string = np.concatenate([[0], parity[bounds[1:-1] - 1]])
        for inside in (0, 1):
            # The parity counts from this stretch; the split may have had an odd number of quotes before.
            hidden = (inside + sums["quotes"]) & 1
            changes = np.add.reduceat(np.where(parity == hidden, depth, 0), bounds[:-1], dtype=np.int64)
            before = sums["change"][inside] + np.cumsum(changes) - changes
            depths, counts = np.unique(before[in_string == hidden], return_counts=True)
            sums["starts"][inside].update(dict(zip(depths.tolist(), counts.tolist())))
            sums["change"][inside] += int(changes.sum())
        sums["quotes"] += int(parity[-1])
    if split is not None:
        yield row()


def _split_starts(splits: list[Row], files: list[str]) -> dict[tuple[str, int], SplitStart]:
    """How every split starts; raises unless every file is one complete JSON object."""
    seen = {_same_file(s["file"]) for s in splits}
    missing = [f for f in files if _same_file(f) not in seen]
    if missing:
        raise ValueError(f"snapshot file {missing[0]} is empty")
    found = {}
    splits = sorted(splits, key=lambda s: (s["file"], s["block"]))
    for i, s in enumerate(splits):
        if first := i == 0 or splits[i - 1]["file"] != s["file"]:
            quotes = depth = members = 0
            opens = s["opens"]
        last = i + 1 == len(splits) or splits[i + 1]["file"] != s["file"]
        found[s["file"], s["block"]] = SplitStart(bool(quotes & 1), depth, members, first, last)
        members += s["starts"][quotes & 1].get(1 - depth, 0) + first
        depth += s["change"][quotes & 1]
        quotes += s["quotes"]
        if last and not (opens and s["closes"] and depth == 0 and quotes % 2 == 0):
            raise ValueError(f"snapshot file {s['file']} is truncated or not one JSON object")
    return found


def _cut(batches: Iterator[pa.RecordBatch], starts: dict[tuple[str, int], SplitStart]) -> Iterator[pa.RecordBatch]:
    """The members of every split, each with a comma at its end; those that may go on in another split are not ``whole``."""
    split, start, held, begun = None, None, [], False
    in_string = depth = member = 0

    def pieces(text: bytes, bounds: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
        n = len(whole)
        texts = pa.StringArray.from_buffers(n, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text))
        columns = [pa.array([split[0]] * n), pa.array(np.arange(member, member + n)), pa.array(np.full(n, split[1])), pa.array(whole), texts]
        return pa.RecordBatch.from_arrays(columns, names=["file", "member", "block", "whole", "text"])

    def rest() -> Iterator[pa.RecordBatch]:
        """What is left at the end of a split."""
        text = b"".join(held)
        if start.last:
            text = re.sub(rb"\}\s*,\Z", b",", text)
            if member == 0 and not text[:-1].strip():
                return  # an empty object
        yield pieces(text, np.array([0, len(text)]), np.array([False]))

    for now, text, bounds in _runs(batches):
        skipped = 0
        if now != split:
            if split is not None:
                yield from rest()
            split, start, held, begun = now, starts[now], [], False
            in_string, depth, member = int(start.in_string), start.depth, start.members - 1
            if start.first:
                skipped, member, begun = re.match(rb"\s*\{", text).end(), 0, True
        parity, change = _quotes_and_depths(text)
        changes = np.add.reduceat(np.where(parity == in_string, change, 0), bounds[:-1], dtype=np.int64)
        outside = np.concatenate([[0], parity[bounds[1:-1] - 1]]) == in_string
        cuts = bounds[:-1][outside & (depth + np.cumsum(changes) - changes == 1)]
        depth, in_string = depth + int(changes.sum()), in_string ^ int(parity[-1])
        if len(cuts):
            before = b"".join(held)
            ends = np.concatenate([[0], cuts - skipped + len(before)])
            whole = np.ones(len(cuts), bool)
            whole[0] = begun
            if ends[1] == 0:  # the split starts with a new member
                ends, whole, member = ends[1:], whole[1:], member + 1
            if len(whole):
                yield pieces(before + text[skipped : cuts[-1]], ends, whole)
            member, held, begun, skipped = member + len(whole), [], True, int(cuts[-1])
        held.append(text[skipped:])
    if split is not None:
        yield from rest()


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Members of the snapshot file(s) at ``path``: (file_path, position, deal_key, value).

    ``position`` is the 0-based rank of the member in its file; ``value`` is
    the member's JSON text as written (surrounding white space removed).
    """
    raw = spark.read.option("lineSep", ",").text(path)
    records = raw.select(
        F.concat("value", F.lit(",")).alias("value"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    folder = scratch_folder(spark, "snapshot-members")
    with _same_splits(spark):
        starts = _split_starts(records.mapInArrow(_sum_up, _SUMS).collect(), raw.inputFiles())
        records.mapInArrow(lambda batches: _cut(batches, starts), _PIECES).write.option("compression", "zstd").parquet(folder)

    pieces = spark.read.schema(_PIECES).parquet(folder)
    parts = F.array_sort(F.collect_list(F.struct("block", "text")))
    across = pieces.filter(~F.col("whole")).groupBy("file", "member").agg(F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"))
    members = pieces.filter("whole").select("file", "member", "text").unionByName(across)
    text = F.expr("left(text, length(text) - 1)")  # without the comma at its end
    key = F.regexp_extract(text, _KEY, 1)
    value = F.btrim(F.substring(text, F.length(F.regexp_extract(text, _KEY, 0)) + 1, F.length("text")), F.lit(_SPACE))
    parsed = members.select(
        F.col("file").alias("file_path"),
        F.col("member").alias("position"),
        F.try_element_at(F.from_json(F.concat(F.lit("["), key, F.lit("]")), "array<string>"), F.lit(1)).alias("deal_key"),
        value.alias("value"),
    )
    wrong = parsed.filter(F.col("deal_key").isNull() | parse_body("value").isNull())
    bad = wrong.agg(F.min(F.struct("file_path", "position")).alias("first")).first()["first"]
    if bad is not None:
        raise ValueError(f"snapshot file {bad['file_path']} has a malformed member near position {bad['position']}")
    return parsed


def _same_file(uri: str) -> str:
    """A file URI in one spelling (``file:/x`` and ``file:///x`` name the same file)."""
    return re.sub(r"\Afile:/+", "/", uri)


def read_members(spark: SparkSession, path: str, snapshot_id: int) -> DataFrame:
    """A snapshot file's members shaped like the member table: (snapshot_id, seq, deal_key, body).

    ``seq`` is the member's position in the file, so "first" and "last" by
    seq keep their file-order meaning for the merge.
    """
    rows = read_snapshot(spark, path)
    return rows.select(
        F.lit(int(snapshot_id)).cast("long").alias("snapshot_id"),
        F.col("position").alias("seq"),
        "deal_key",
        F.col("value").alias("body"),
    )
