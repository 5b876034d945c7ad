"""Language identification by compression.

A text in some language compresses best with a dictionary of that language.
For every language a raw-content zstandard dictionary is built from a bounded
sample of labelled texts.  A text is encoded once per dictionary, and the
language of the smallest encoding wins.  When the two smallest encodings are
nearly the same size, the decision is marked as rejected.  A long text is encoded
in segments that each start from the dictionary, so the right language's lead
grows with the text.

Texts that are null or hold no letter get the language ``und``, score 0, and
are rejected.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pieceledger.llm.stored import with_fields

UNDETERMINED = "und"
#: Bounds of the training sample: texts per language, characters taken from
#: each of them, shares of a language that are sampled apart before they are
#: sampled together, and bytes of each dictionary.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 400
SAMPLE_SHARES = 256
DICTIONARY_BYTES = 32_768
#: Bytes of text that are encoded from one start of the dictionary.
SEGMENT_BYTES = 32_768
#: A decision is rejected when the second-best encoding is larger by less than this share.
MIN_MARGIN = 0.002


class _LettersOrSpaces(dict):
    """For ``str.translate``: letters stay and all other characters become spaces, each looked up once.

    Fractions, circled numbers, Roman numerals and the like are no letters, though patterns count them as word characters.
    """

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = char if char.isalnum() and unicodedata.category(char)[0] != "N" else " "
        return self[code]


_LETTERS = _LettersOrSpaces()

# The fast strategy with short matches; windows reach over the dictionary and a segment.
_PARAMETERS = {"window_log": 18, "hash_log": 16, "chain_log": 16, "min_match": 4, "target_length": 1, "strategy": zstandard.STRATEGY_FAST}


def letters_only(text: str) -> str:
    """Lower-case words with single spaces around them."""
    return f" {' '.join(text.lower().translate(_LETTERS).split())} "


def learn_dictionaries(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """One dictionary per language, from a repeatable sample of the different labelled excerpts.

    Only the sample reaches the driver: at most ``sample_texts`` excerpts of
    ``SAMPLE_CHARS`` characters for each language.  Rows without text or label
    teach nothing.
    """
    text, lang = F.col(text_column), F.col(lang_column)
    sample = (
        labelled.filter(text.isNotNull() & lang.isNotNull())
        .select(lang.cast("string").alias("lang"), F.substring(text, 1, SAMPLE_CHARS).alias("text"))
        .distinct()  # copies have the same place in the draw and would fill a dictionary
        .withColumn("draw", F.xxhash64("text")).withColumn("share", F.pmod("draw", F.lit(SAMPLE_SHARES)))
    )
    for group in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("draw"), "text")
        sample = sample.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= sample_texts)
    parts: dict[str, list[str]] = {}
    for row in sorted(sample.collect(), key=lambda r: (r["lang"], r["place"])):
        parts.setdefault(row["lang"], []).append(letters_only(row["text"]))
    return {lang: "".join(texts).encode()[:DICTIONARY_BYTES] for lang, texts in parts.items()}


class LanguageCoder:
    """Encoders for every language, made once per task."""

    def __init__(self, dictionaries: dict[str, bytes]):
        parameters = zstandard.ZstdCompressionParameters(**_PARAMETERS)
        self.coders = []
        for lang, content in sorted(dictionaries.items()):
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(compression_params=parameters)
            self.coders.append((lang, zstandard.ZstdCompressor(compression_params=parameters, dict_data=shared)))

    def decide(self, text: str | None) -> tuple[str, float]:
        """The language and the relative lead of its encoding over the next one."""
        plain = letters_only(text or "")
        if not plain.strip() or not self.coders:
            return UNDETERMINED, 0.0
        data = plain.encode()
        segments = [data[at : at + SEGMENT_BYTES] for at in range(0, len(data), SEGMENT_BYTES)]
        sizes = sorted((sum(len(coder.compress(x)) for x in segments), lang) for lang, coder in self.coders)
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text_column: str = "text", min_margin: float = MIN_MARGIN) -> DataFrame:
    """``docs`` with three more columns: lang_pred, score (0 to 1), rejected."""
    if clash := {"lang_pred", "score", "rejected"} & set(docs.columns):
        docs = docs.drop(*clash)
    names = docs.columns

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = LanguageCoder(dictionaries)
        for batch in batches:
            found = [coder.decide(text) for text in batch.column(text_column).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()),
                 pa.array([x[0] == UNDETERMINED or x[1] < min_margin for x in found], pa.bool_())],
                names=[*names, "lang_pred", "score", "rejected"],
            )

    return docs.mapInArrow(decide, with_fields(docs.schema, "lang_pred string, score double, rejected boolean"))
