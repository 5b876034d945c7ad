"""License detection with a positional index of rare words.

Every license template is indexed by its rarest words over the scanned texts
(highest inverse document frequency) and their places in the template.  The postings of
all templates lie in one hash table, so each word of a text is looked up once, however
many templates there are.  A text that holds such words at the same distances matches the
template, and the match counts only if the template's key phrase stands where the template
has it.  Names of well-known licenses are templates that must stand as a whole.

Everything is built from Spark SQL functions.  A text is handled where it
lies; only the document frequencies of the template words are shuffled.  Words
are runs of letters, digits and non-ASCII characters, with A to Z in lower case.
A null text counts as empty, and repeated rows are scanned each on its own.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Names of licenses, and the label each stands for.
NAME_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


class Template(NamedTuple):
    label: str
    text: str
    key_phrase: str


#: Usual notices, headers and opening sentences of public licenses, as words.
TEMPLATES = [
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Template(
        "gpl-3.0", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license",
        "gnu general public license as published by the free software foundation either version 3",
    ),
    Template(
        "gpl-2.0", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license",
        "gnu general public license as published by the free software foundation either version 2",
    ),
    Template("lgpl", "the terms of the gnu lesser general public license", "lesser general public license"),
    Template("agpl", "the terms of the gnu affero general public license", "affero general public license"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Template("cc-by-4.0", "creative commons attribution 4 0 international", "creative commons attribution 4 0"),
    Template("cc-by-sa-4.0", "creative commons attribution sharealike 4 0 international", "creative commons attribution sharealike 4 0"),
    Template("cc-by-nc-4.0", "creative commons attribution noncommercial 4 0 international", "creative commons attribution noncommercial 4 0"),
    Template("cc-by-nd-4.0", "creative commons attribution noderivatives 4 0 international", "creative commons attribution noderivatives 4 0"),
    Template("cc0-1.0", "cc0 1 0 universal", "cc0 1 0 universal"),
    Template("mit", "released under the mit license", "mit license"),
    Template(
        "mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "permission is hereby granted free of charge",
    ),
    Template(
        "isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("epl-2.0", "the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
    Template("epl-2.0", "the terms of the eclipse public license v 2 0", "eclipse public license v 2 0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software released into the public domain"),
    Template("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license version 1 0"),
]
#: Words of a template that are indexed, and the share of them that must agree in place.
INDEXED_WORDS = 6
AGREEING_SHARE = 0.6


def lower_words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def word_frequencies(docs: DataFrame, text_column: str, templates: list[Template]) -> dict[str, int]:
    """In how many texts each template word occurs; at most one row per template word reaches the driver."""
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    found = docs.select(F.explode(F.array_intersect(lower_words(F.col(text_column)), F.lit(vocabulary))).alias("word")).groupBy("word").count()
    return {w: 0 for w in vocabulary} | {r["word"]: r["count"] for r in found.collect()}


def rare_words(template: Template, frequency: dict[str, int]) -> list[tuple[int, str]]:
    """(place, word) of the template's rarest different words, rarest first."""
    words = template.text.split()
    first_place = {w: words.index(w) for w in words}
    return [(first_place[w], w) for w in sorted(first_place, key=lambda w: (frequency.get(w, 0), w))[:INDEXED_WORDS]]


def _needed(indexed: int) -> int:
    return max(1, -int(-AGREEING_SHARE * indexed // 1))


class PostingIndex:
    """Where each indexed word stands in which template, as Spark arrays that are read by position."""

    def __init__(self, templates: list[Template], indexed: list[list[tuple[int, str]]]):
        self.slots = 1 << (4 * sum(map(len, indexed))).bit_length()
        slots = [[] for _ in range(self.slots)]
        for number, (template, words) in enumerate(zip(templates, indexed)):
            for at, word in words:
                entry = F.struct(F.lit(word).alias("word"), F.lit(number).alias("template"), F.lit(at).alias("at"), F.lit(_needed(len(words))).alias("needed"))
                slots[zlib.crc32(word.encode()) % self.slots].append(entry)
        none = F.array().cast("array<struct<word:string,template:int,at:int,needed:int>>")
        self.postings = F.array(*(F.array(*entries) if entries else none for entries in slots))
        self.phrases = F.array(*(self._phrase(t) for t in templates))

    @staticmethod
    def _phrase(template: Template) -> Column:
        """The key phrase, and how many words of the template stand before it."""
        before = f" {template.text} ".split(f" {template.key_phrase} ")[0].split()
        return F.struct(F.lit(len(before)).alias("place"), F.lit(template.key_phrase.split()).alias("words"))

    def matches(self, words: Column) -> Column:
        """(template, begin) of every template found in ``words``; a template cut at its front may begin before the text."""

        def begins(word: Column, place: Column) -> Column:
            entries = F.filter(F.get(self.postings, F.pmod(F.crc32(word), F.lit(self.slots)).cast("int")), lambda e: e["word"] == word)
            return F.transform(entries, lambda e: F.struct(e["template"].alias("template"), (place - e["at"]).alias("begin"), e["needed"].alias("needed")))

        def agreed(found: Column) -> Column:
            # Each indexed word gives a beginning once, so agreeing words are equal neighbours after sorting.
            return F.array_distinct(F.filter(found, lambda b, k: F.get(found, k + b["needed"] - 1) == b))

        def verified(b: Column) -> Column:
            phrase = F.get(self.phrases, b["template"])
            start = b["begin"] + phrase["place"]
            return F.when(start >= 0, F.slice(words, start + 1, F.size(phrase["words"])) == phrase["words"]).otherwise(False)

        found = F.transform(F.array(F.array_sort(F.flatten(F.transform(words, begins)))), agreed)  # sorted once, then read by the filter
        return F.filter(F.flatten(found), verified)


def scan_licenses(docs: DataFrame, text_column: str = "text", templates: list[Template] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """``docs`` without its text and with the findings.

    n_words: words of the text.  phrase_places: places of the license names in
    words from 0, one entry for each name and place.  phrase_labels and
    template_labels: sorted different labels.
    """
    templates, phrases = templates or TEMPLATES, phrases or NAME_PHRASES
    names = [Template(label, phrase, phrase) for phrase, label in phrases.items()]
    frequency = word_frequencies(docs, text_column, templates + names)
    indexed = [rare_words(t, frequency) for t in templates] + [rare_words(t, frequency)[:1] for t in names]
    index = PostingIndex(templates + names, indexed)

    # A match has at least `needed` of the indexed words, so it has one of the
    # (indexed - needed + 1) rarest; texts without any of them are not looked up.
    rarest = sorted({w for words in indexed for _, w in words[: len(words) - _needed(len(words)) + 1]})
    added = ("n_words", "phrase_places", "phrase_labels", "template_labels")
    kept = [c for c in docs.columns if c not in (text_column, *added)]
    none = F.array().cast("array<struct<template:int,begin:int,needed:int>>")
    words = docs.select(F.struct(*kept).alias("_row") if kept else F.lit(None).alias("_row"), lower_words(F.coalesce(F.col(text_column), F.lit(""))).alias("_words"))
    found = words.select(
        "_row", F.size("_words").cast("long").alias("n_words"),
        F.when(F.arrays_overlap("_words", F.lit(rarest)), index.matches(F.col("_words"))).otherwise(none).alias("_found"),
    )
    label = F.lit([t.label for t in templates + names])
    labels = lambda matches: F.array_sort(F.array_distinct(F.transform(matches, lambda m: F.get(label, m["template"]))))
    named = F.filter("_found", lambda m: m["template"] >= len(templates))
    return found.select(
        *(F.col("_row")[c].alias(c) for c in kept), "n_words", F.transform(named, lambda m: m["begin"]).alias("phrase_places"),
        labels(named).alias("phrase_labels"), labels(F.filter("_found", lambda m: m["template"] < len(templates))).alias("template_labels"),
    )
