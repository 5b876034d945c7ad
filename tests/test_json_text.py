"""Only whole valid JSON texts are parsed."""

import pytest
from pyspark.sql import functions as F

from pieceledger.functions.json_values import digits_to_long, json_amount, json_string, parse_body, signed_zeros_as_fractions


@pytest.mark.parametrize(
    ("text", "valid"),
    [('{"a": 1}', True), (' {"a": [1, "x,]"]}\n', True), ('{"a": 1, "a": 2}', True), ("null", True), ('{"a": 1} junk', False), ('{"a": 1}}', False), ('{"a": 1}{"a": 2}', False), ('{"a": 1},', False), ('{"a": 1}, {"b": 2}', False), ('{"a": 1}]', False), ("", False), (None, False)],
)
def test_whole_text_must_be_json(spark, text, valid):
    # The broken texts are made up for the test.
    row = spark.createDataFrame([(text,)], "body string").select(parse_body("body").isNotNull().alias("ok")).first()
    assert row.ok == valid


def test_last_value_of_a_repeated_name_counts(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    row = spark.createDataFrame([('{"a": "x", "a": "y"}',)], "body string").select(json_string(parse_body("body"), "$.a").alias("a")).first()
    assert row.a == "y"


def test_signed_zero_is_no_amount(spark):
    texts = ['{"a": -0, "b": 0}', '{"b": 0, "t": "x: -0, \\" -0}", "a":-0}', '{"a": 1e-0, "b": 0, "c": -0.0}']
    v = parse_body(signed_zeros_as_fractions("body"))
    rows = spark.createDataFrame([(t,) for t in texts], "body string").select(json_amount(v, "$.a"), json_amount(v, "$.b"), json_string(v, "$.t"))
    assert [tuple(r) for r in rows.collect()] == [(None, 0, None), (None, 0, 'x: -0, " -0}'), (None, 0, None)]


def test_digits_are_cast_as_they_are(spark):
    """A number is read without rewriting its text; one that is too large is none."""
    texts = ["0", "000", "0" * 40 + "12", str(2**63 - 1), "0" + str(2**63 - 1), str(2**63), str(2**64 + 1), "9" * 30, "", "1 ", "+1", "\u0663"]
    value = digits_to_long(F.col("t"))
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(value).collect()]
    assert found == [0, 0, 12, 2**63 - 1, 2**63 - 1] + [None] * 7
    assert "regexp_replace" not in str(value)
