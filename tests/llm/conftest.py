"""Small made-up documents for the text operators."""

from __future__ import annotations

import pytest
from made_up_text import prose


@pytest.fixture(scope="session")
def docs(spark):
    """Prose with exact and near copies, repeated rows, ties, nulls, empty and long texts, and columns named like results."""
    base = prose(1, 120)
    words = base.split()
    rows = [(i, prose(i, 40 + i, "de" if i % 3 == 0 else "en"), "de" if i % 3 == 0 else "en", f"s{i % 3}") for i in range(10, 40)]
    rows += [(1, base, "en", "s0"), (2, base.replace(" ", "\n", 7), "en", "s1"), (3, base.replace(" ", "  "), "en", None), (4, base.replace(" ", "  "), "en", None)]
    rows += [(5 + k, " ".join(words[:50] + [f"changed{k}"] + words[51:]), "en", "s0") for k in range(3)]
    rows += [(50, None, "en", "s0"), (51, "", None, "s1"), (52, " \t\n", "de", "s2"), (53, "123 !?", "en", "s2"), (54, "one two", "en", "s2"), (54, "one two", "en", "s2")]
    rows += [(60, prose(60, 30_000), "en", "s1")]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id bigint, text string, lang string, source string, score string, found string")
