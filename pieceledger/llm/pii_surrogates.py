"""Replacing personal data with consistent surrogates.

E-mail addresses, phone and card numbers, bank accounts, social security
numbers, IP addresses and names are replaced by other values of the same type and
format.  A name is recognised after a form of address; from then on each of its
words is replaced wherever it stands in the text.  The replacement is a keyed permutation of
all values with the same pattern (for a name: the same script, and vowels,
consonants and final letter in the same places, so the form of address and a
gendered ending still fit).  Therefore

* one person or number gets the same surrogate in every text, however the
  number is punctuated or the word is capitalised;
* different values never share a surrogate, and no value stays as it was.

The last point is checked over all texts: ``shared_surrogates`` lists every
surrogate that stands for more than one value, and must be empty.

A null text stays null and has no findings.
"""

from __future__ import annotations

import hashlib
import hmac
import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pieceledger.llm.stored import with_fields

EMAIL = re.compile(r"(?<![\w.+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
NUMBER = re.compile(
    r"(?P<account>\b[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b)"
    r"|(?<![\w.])(?P<address>(?:\d{1,3}\.){3}\d{1,3})(?![\w]|\.\d)"
    r"|(?<![\w-])(?P<security>\d{3}-\d{2}-\d{4})(?![\w-])"
    r"|(?<![\w.-])(?P<card>\d(?:[\x20-]?\d){12,18})(?![\w-])"
    r"|(?<![\w.])(?P<phone>\+\d{1,3}[\x20.-]?(?:\(\d{1,4}\)[\x20.-]?)?\d(?:[\x20.-]?\d){5,11}|\(\d{3}\)\x20?\d{3}[\x20.-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)"
)
_DIGITS = re.compile(r"\d(?:\d|\.\d)")  # in every number above
#: Forms of address that a name follows.
TITLES = ["Mr.", "Mr", "Mrs.", "Mrs", "Ms.", "Ms", "Miss", "Sir", "Madam", "Dr.", "Dr", "Prof.", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sra.", "Don", "Doña", "Господин", "Госпожа", "Κύριος", "Κυρία"]
_CAPITAL = "[A-ZÀ-ÖØ-ÞΆ-ΏΑ-ΫЀ-Я]"
#: A name after a form of address; a lone letter that is a word of its own, such as I or A, is none.
NAME = re.compile(
    rf"\b(?={_CAPITAL})(?:{'|'.join(map(re.escape, sorted(TITLES, key=len, reverse=True)))})"
    rf"\x20((?![AIOYÀΗΟИОУЯ]\b(?!\.)){_CAPITAL}(?:\.|[^\W\d_]*)(?:[\x20-]{_CAPITAL}(?:\.|[^\W\d_]+)){{0,2}})"
)

DIGITS = "0123456789"
#: Letters of each script that may take each other's place.
ALPHABETS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäãåæéèêëíìîïóòôöõøœúùûüýÿ", "çćčďđðğłñńňřśşšţťþźżž",
    "аеиоуыэюяё", "бвгджзйклмнпрстфхцчшщъь", "αεηιουω", "βγδζθκλμνξπρσςτφχψ", "άέήίόύώϊϋ",
]
#: Words of a name up to this length are replaced with all their letters.
SHORT_NAME = 3
LETTERS = ["abcdefghijklmnopqrstuvwxyz", DIGITS]
#: Country codes of two digits; those of one digit are 1 and 7, all others have three.
TWO_DIGIT_COUNTRIES = frozenset("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())


class Finding(NamedTuple):
    start: int
    end: int
    kind: str
    value: str
    surrogate: str


class Permutation:
    """Keyed permutations of whole numbers below any size, without a fixed point."""

    def __init__(self, key: bytes):
        self.key = key

    def _round(self, tweak: str, k: int, value: int) -> int:
        return int.from_bytes(hmac.digest(self.key, f"{tweak}|{k}|{value}".encode(), "sha256")[:16])

    def _walk(self, value: int, size: int, tweak: str, sign: int) -> int:
        """A Feistel network over a slightly larger square, repeated until the result is below ``size``."""
        side = math.isqrt(size - 1) + 1
        rounds = range(6) if sign > 0 else range(5, -1, -1)
        while True:
            left, right = divmod(value, side)
            for k in rounds:
                if k % 2:
                    left = (left + sign * self._round(tweak, k, right)) % side
                else:
                    right = (right + sign * self._round(tweak, k, left)) % side
            value = left * side + right
            if value < size:
                return value

    def __call__(self, value: int, size: int, tweak: str) -> int:
        """One step along a single keyed cycle through all values below ``size``."""
        if size < 2:
            return value
        return self._walk((self._walk(value, size, tweak, 1) + 1) % size, size, tweak, -1)


def permuted_text(text: str, alphabets: list[str], permute: Permutation, kind: str) -> str:
    """Permute the text among all texts with the same alphabets in the same places; capitals stay where they are."""
    low = text.lower()
    if len(low) != len(text):
        low = text
    of = [next((a for a in alphabets if c in a), "") for c in low]
    value, size = 0, 1
    for c, a in zip(low, of):
        if a:
            value, size = value * len(a) + a.index(c), size * len(a)
    value = permute(value, size, f"{kind}|{''.join(a[0] if a else c for c, a in zip(low, of))}")
    out = []
    for c, was, a in zip(reversed(low), reversed(text), reversed(of)):
        if a:
            value, at = divmod(value, len(a))
            c = a[at]
        out.append(c.upper() if was != was.lower() else c)
    return "".join(reversed(out))


def _refill(template: str, digits: str) -> str:
    """Put new digits or letters into the places of the old ones."""
    new = iter(digits)
    return "".join(next(new) if c.isalnum() else c for c in template)


def luhn_digit(digits: str) -> int:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _email(value: str, permute: Permutation) -> str:
    local, _, domain = value.partition("@")
    names, _, top = domain.rpartition(".")
    return f"{permuted_text(local, LETTERS, permute, 'mailbox')}@{permuted_text(names, LETTERS, permute, 'domain')}.{top}"


def _card(value: str, permute: Permutation) -> str:
    digits = re.sub(r"\D", "", value)
    wrong_by = (int(digits[-1]) - luhn_digit(digits[:-1])) % 10  # a valid number stays valid
    body = digits[0] + permuted_text(digits[1:-1], [DIGITS], permute, f"card{digits[0]}{wrong_by}")
    return _refill(value, body + str((luhn_digit(body) + wrong_by) % 10))


def _phone(value: str, permute: Permutation) -> str:
    digits = re.sub(r"\D", "", value)
    country = digits[: _country_size(digits)] if value[0] == "+" else ""
    digits = digits[len(country) :]
    lead = ["23456789", "01"]
    first = next(a for a in lead if digits[0] in a)
    number = permute(first.index(digits[0]) * 10 ** (len(digits) - 1) + int(digits[1:]), len(first) * 10 ** (len(digits) - 1), f"phone{country}{len(digits)}{first}")
    head, tail = divmod(number, 10 ** (len(digits) - 1))
    return _refill(value, country + first[head] + str(tail).zfill(len(digits) - 1))


def _country_size(digits: str) -> int:
    """How many digits the country code at the start of an international number has; no code begins another."""
    return 1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGIT_COUNTRIES else 3


def _address(value: str, permute: Permutation) -> str:
    parts = [int(x) for x in value.split(".")]
    if max(parts) <= 255:
        number = permute(int.from_bytes(bytes(parts)), 1 << 32, "address")
        return ".".join(map(str, number.to_bytes(4)))
    # Not an address of the network; another one of that sort takes its place.
    while True:
        number = permute(int("".join(f"{x:03d}" for x in parts)), 10**12, "numbers")
        parts = [number // 1000**k % 1000 for k in (3, 2, 1, 0)]
        if max(parts) > 255:
            return ".".join(map(str, parts))


def _account(value: str, permute: Permutation) -> str:
    plain = value.replace(" ", "")
    check = lambda body: 98 - int("".join(str(int(c, 36)) for c in body + plain[:2] + "00")) % 97
    wrong_by = (int(plain[2:4]) - check(plain[4:])) % 97
    body = permuted_text(plain[4:], LETTERS, permute, f"account{plain[:2]}{wrong_by}")
    return _refill(value, f"{plain[:2]}{(check(body) + wrong_by - 2) % 97 + 2:02d}{body}")


def _name(value: str, permute: Permutation) -> str:
    # The last letter of a longer word stays, and with it the ending that shows gender.
    def word(m: re.Match) -> str:
        kept = "" if len(m[0]) <= SHORT_NAME else m[0][-1]
        return permuted_text(m[0][: len(m[0]) - len(kept)], ALPHABETS, permute, "name" + kept.lower()) + kept

    return re.sub(r"[^\W\d_]+", word, value)


def _mentions(text: str, names: list[str]) -> Iterator[tuple[int, int]]:
    """Where the words of these names stand in the text; single letters only count within a name."""
    words = {w for name in names for w in re.findall(r"[^\W\d_]{2,}", name)}
    if words:
        for m in re.finditer(rf"(?<!\w)(?:{'|'.join(sorted(words))})(?!\w)", text):
            yield m.span()


MAKERS: dict[str, Callable[[str, Permutation], str]] = {
    "email": _email, "card": _card, "phone": _phone, "address": _address, "account": _account, "name": _name,
    "security": lambda value, permute: permuted_text(value, [DIGITS], permute, "security"),
}


def _canonical(kind: str, value: str) -> str:
    """The form in which two mentions of one value are equal."""
    if kind in ("email", "name"):
        return value.lower()
    if kind == "address":
        return ".".join(str(int(x)) for x in value.split("."))
    return re.sub(r"[^\w+]", "", value)


def surrogates(text: str, permute: Permutation) -> tuple[str, list[Finding]]:
    """The text with all personal data replaced, and what was replaced (places in the old text)."""
    spans = [(m.start(), m.end(), "email") for m in EMAIL.finditer(text)] if "@" in text else []
    if _DIGITS.search(text):
        spans += [(*m.span(), m.lastgroup) for m in NUMBER.finditer(text)]
    named = list(NAME.finditer(text))
    spans += [(*m.span(1), "name") for m in named]
    spans += [(*span, "name") for span in _mentions(text, [m[1] for m in named])]
    found, out, at = [], [], 0
    for start, end, kind in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start >= at:
            old = text[start:end]
            if kind not in ("email", "name") and not old.isascii():
                old = re.sub(r"\d", lambda m: str(int(m[0])), old)  # digits of other scripts
            new = MAKERS[kind](old, permute)
            found.append(Finding(start, end, kind, _canonical(kind, old), _canonical(kind, new)))
            out += [text[at:start], new]
            at = end
    return "".join([*out, text[at:]]), found


def replace_personal_data(docs: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """``docs`` with its text replaced, and ``found``: kind, start and end in the old text, value_hash (keyed) and surrogate.

    The old values themselves are not returned.
    """
    names = [c for c in docs.columns if c != "found"]
    entity = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value_hash", pa.string()), ("surrogate", pa.string())])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute = Permutation(key)
        hashed = lambda x: hmac.new(key, f"{x.kind}|{x.value}".encode(), hashlib.sha256).hexdigest()[:32]
        for batch in batches:
            done = [(None, []) if t is None else surrogates(t, permute) for t in batch.column(text_column).to_pylist()]
            texts = pa.array([x[0] for x in done], pa.string())
            found = pa.array([[{"kind": f.kind, "start": f.start, "end": f.end, "value_hash": hashed(f), "surrogate": f.surrogate} for f in x[1]] for x in done], pa.list_(entity))
            yield pa.RecordBatch.from_arrays([*(texts if c == text_column else batch.column(c) for c in names), found], names=[*names, "found"])

    source = docs.select(names)
    return source.mapInArrow(replace, with_fields(source.schema, "found array<struct<kind: string, start: bigint, `end`: bigint, value_hash: string, surrogate: string>>"))


def shared_surrogates(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one value: kind, surrogate, values."""
    entities = replaced.select(F.explode("found").alias("e")).select("e.kind", "e.surrogate", "e.value_hash").distinct()
    return entities.groupBy("kind", "surrogate").agg(F.count("*").alias("values")).filter("values > 1")
