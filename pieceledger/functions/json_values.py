"""Typed values from JSON text, with strict type checks.

A body is parsed once into a VARIANT.  Each field is then read only when its
JSON type is the one the deal schema requires: a JSON number never stands in
for a string, a fraction or exponent never stands in for an integer, and
amounts are never routed through floating point.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pieceledger.config import INT32_MAX
from pieceledger.session import REPEATED_NAMES

# Whole text made of ASCII digits (\z, unlike $, does not accept a trailing newline).
DIGITS = r"\A[0-9]+\z"


def parse_body(text: Column | str) -> Column:
    """VARIANT of a JSON text, null when the text is not valid JSON.

    The parser stops after the first value, so the text is parsed as the first
    of two elements.  Only when nothing follows its value does the second
    element, a hash of the text, stand in its place.  Of a repeated field name
    the last value counts; the parser refuses such text unless the session allows
    it, so it is allowed here whatever the caller has set.
    """
    SparkSession.active().conf.set(REPEATED_NAMES, "true")
    text = F.col(text) if isinstance(text, str) else text
    seal = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == seal, F.try_variant_get(pair, "$[0]", "variant"))


def json_type(v: Column, path: str) -> Column:
    """Spark type name of the JSON value at ``path`` (STRING, BIGINT, BOOLEAN, ...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def json_string(v: Column, path: str) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_boolean(v: Column, path: str) -> Column:
    """The value when it is a JSON boolean, else null."""
    return F.when(json_type(v, path) == "BOOLEAN", F.try_variant_get(v, path, "boolean"))


def json_int32(v: Column, path: str) -> Column:
    """The value when it is a JSON integer in int range, else null.

    Integers parse as BIGINT; ``1.0`` parses as a decimal and ``1e3`` as a
    double, so both are refused.
    """
    return F.when(json_type(v, path) == "BIGINT", F.try_variant_get(v, path, "int"))


def digits_to_long(text: Column) -> Column:
    """A text of ASCII digits as an exact bigint, null when not digits or too large."""
    return F.when(text.rlike(DIGITS), text.try_cast("long"))


# A whole number written -0 and the text before it; strings are passed over as a whole.
_SIGNED_ZERO = r'''\G((?:[^"-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|-(?!0\s*[,}\]])|(?<=[eE])-)*+)-0(?=\s*[,}\]])'''


def signed_zeros_as_fractions(text: Column | str) -> Column:
    """JSON text in which the number -0 reads -0.0: a parsed integer has lost its sign, a fraction is never an amount."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"-0\s*[,}\]]"), F.regexp_replace(text, _SIGNED_ZERO, "$1-0.0")).otherwise(text)


def json_amount(v: Column, path: str) -> Column:
    """Unsigned 64-bit amount from a JSON digit string or a plain JSON integer."""
    t = json_type(v, path)
    as_text = digits_to_long(F.try_variant_get(v, path, "string"))
    as_number = F.try_variant_get(v, path, "long")
    return F.when(t == "STRING", as_text).when((t == "BIGINT") & (as_number >= 0), as_number)


def parse_deal_key(key: Column | str) -> Column:
    """Deal id of a member key: plain ASCII decimal digits up to int32 max, else null."""
    k = F.col(key) if isinstance(key, str) else key
    value = digits_to_long(k)
    return F.when(value <= F.lit(INT32_MAX), value)
