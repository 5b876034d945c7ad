"""Removal of repeated passages against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from pieceledger.llm import passage_dedup


def expected(rows: list[tuple[int, str | None]]) -> list[tuple]:
    """id, words, removed words and kept text; ``rows`` come in order."""
    seen, out = set(), []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def _found(df) -> list[tuple]:
    return [(r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.kept) for r in df.collect()]


def _texts(count: int, seed: int) -> list[tuple[int, str]]:
    """Texts put together from passages of each other, with single words changed, common phrases and loops."""
    rng = random.Random(seed)
    fresh = lambda n: [f"{rng.choice('abcXYZé')}{rng.randrange(400)}" for _ in range(n)]
    phrases, texts = [fresh(n) for n in (12, 15, 19, 20, 21, 25)], []
    for i in range(count):
        words = fresh(rng.randrange(30))
        for _ in range(rng.randrange(6)):
            kind = rng.random()
            if kind < 0.5 and texts:
                source = rng.choice(texts)[1].split()
                begin = rng.randrange(len(source) + 1)
                piece = source[begin : begin + rng.randrange(60)]
                if piece and rng.random() < 0.3:
                    piece[rng.randrange(len(piece))] = "changed"
                words += piece
            elif kind < 0.8:
                words += rng.choice(phrases)
            else:
                words += fresh(rng.randrange(1, 5)) * rng.randrange(12)
            words += fresh(rng.randrange(4))
        texts.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    return texts


@pytest.mark.parametrize("block, part", [(8_000_000, 30_000_000), (3_000, 9_000)], ids=["one block", "many blocks"])
def test_repeated_passages(spark, monkeypatch, block, part):
    monkeypatch.setattr(passage_dedup, "BLOCK_BYTES", block)
    monkeypatch.setattr(passage_dedup, "PART_BYTES", part)
    texts = _texts(400, 7)
    shuffled = random.Random(1).sample(texts, len(texts))
    df = spark.createDataFrame(shuffled, "doc_id bigint, text string").repartition(5)
    assert sorted(_found(passage_dedup.remove_repeated_passages(df))) == expected(texts)


def test_odd_rows(docs):
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: r[0])
    found = _found(passage_dedup.remove_repeated_passages(docs))
    assert sorted(found) == sorted(expected(rows)) and sum(r[2] for r in found) > 200
    assert passage_dedup.remove_repeated_passages(docs.limit(0)).collect() == []


def test_rows_without_id_come_last(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(None, text), (5, text), (5, text), (None, text + " end")], "doc_id int, text string")
    assert sorted((r[0] or 0, r[1] - r[2]) for r in _found(passage_dedup.remove_repeated_passages(df))) == [(0, 0), (0, 1), (5, 0), (5, 30)]
