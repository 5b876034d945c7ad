"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder of tables) and works on all rows that the
stage before it kept.  The stages between write their documents as Parquet, so a
lost executor never costs more than the stage at hand.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pieceledger.llm import exact_dedup, language_id, sequence_packing, shingle_join, source_mixing
from pieceledger.llm.document_jobs import SOURCE_WEIGHTS, documents, tokenizer_path
from pieceledger.llm.stored import stored


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents whose language cannot be told; the labelled ones teach the dictionaries."""
    dictionaries = language_id.learn_dictionaries(docs)
    numbered = docs.toDF(*(f"column_{i}" for i in range(len(docs.columns))))  # no name clashes with the findings
    found = language_id.identify_languages(numbered, dictionaries, f"column_{docs.columns.index('text')}")
    return found.filter("not rejected").select(numbered.columns).toDF(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each group of equal texts; an id with several texts keeps those that are not copies."""
    found = stored(exact_dedup.find_exact_copies(docs).select(F.col("doc_id").alias("id"), "kept", F.col("text_sha256").alias("sha")), "exact-copies")
    sha = exact_dedup.sha256(exact_dedup.without_space(docs["text"]))

    def same(rows: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(rows["id"]) & (sha == rows["sha"])

    dropped = found.filter("not kept").select("id", "sha")
    left = docs.join(dropped, same(dropped), "left_anti")
    repeated = stored(found.filter("kept").groupBy("id", "sha").count().filter("count > 1").select("id", "sha"), "repeated-rows")
    if repeated.isEmpty():
        return left
    longest = F.max_by(F.struct(*(docs[c] for c in docs.columns)), F.struct(F.length(docs["text"]), docs["text"]))
    once = docs.join(repeated, same(repeated)).groupBy("id", "sha").agg(longest.alias("row")).select("row.*")
    return left.join(repeated, same(repeated), "left_anti").union(once)


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    dropped = shingle_join.find_near_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("id"), "row_key")
    same = docs["doc_id"].eqNullSafe(dropped["id"]) & (F.xxhash64(docs["doc_id"], docs["text"]) == dropped["row_key"])
    return docs.join(dropped, same, "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Bring the sources to their target shares: a document occurs as often as the mix takes it."""
    mix = source_mixing.mix_sources(docs, F.array("source"), source_mixing.word_count(F.col("text")), SOURCE_WEIGHTS)
    times = mix.filter("repeats > 0").groupBy(F.col("doc_id").alias("id")).agg(F.max("repeats").cast("int").alias("times"))
    copies = docs.join(times, docs["doc_id"].eqNullSafe(times["id"])).select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), times["times"])))
    return copies.select(*(docs[c] for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut the documents into training sequences, similar ones side by side."""
    return sequence_packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("source_mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The last stage's result over ``documents`` in the folder ``base``."""
    docs = documents(spark, base)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"pipeline-{name}")
    return docs
