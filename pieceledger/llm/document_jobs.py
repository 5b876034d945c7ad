"""The operators of this package applied to a folder of tables.

Every job takes a session and a folder holding ``documents.parquet`` (and
``embeddings.parquet`` for the vector search), reads all rows and whole texts,
and returns one DataFrame.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pieceledger.llm import (
    context_mixing, credential_links, embedding_whitening, exact_dedup, language_id, license_scan, passage_dedup, periodic_runs,
    pii_surrogates, sequence_packing, shingle_join, source_mixing, vector_search,
)
from pieceledger.llm.stored import stored

SOURCE_WEIGHTS = (5, 2, 1)


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def fold(id_column: str, folds: int) -> Column:
    """A fixed split of documents into folds, by the CRC-32 of the id as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document the copy that stays: the longest original text, then the smallest id."""
    return exact_dedup.find_exact_copies(documents(spark, base))


def credentials(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the strong spans, and all spans with the linked weak parts."""
    found = credential_links.scan_credentials(documents(spark, base).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("strong", lambda p: p["kind"] == kind)).cast("long")
    spans = lambda parts: F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")
    rank = F.create_map(*(F.lit(x) for pair in ((k, i) for i, k in enumerate(credential_links.KINDS)) for x in pair))
    keyed = F.transform(F.concat("strong", "linked"), lambda p: F.struct(p["start"], rank[p["kind"]], p["end"], p["kind"]))
    in_order = F.transform(F.array_sort(keyed), lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), p["kind"].alias("kind")))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(spans("strong"), 256).alias("base_sha256"), spans(in_order).alias("spans"), F.size("linked").cast("long").alias("n_linked"),
    )


def languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = documents(spark, base).select("doc_id", "text", "lang").withColumn("held_out", fold("doc_id", 4) == 2)
    dictionaries = language_id.learn_dictionaries(docs.filter("not held_out"))
    found = language_id.identify_languages(docs.select("doc_id", "held_out", "text"), dictionaries)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    docs = documents(spark, base)
    mixed = source_mixing.mix_sources(docs, F.array("source"), source_mixing.word_count(F.col("text")), SOURCE_WEIGHTS)
    return mixed.select(
        "doc_id", "size", F.get("source_sizes", F.lit(0)).alias("source_size"), F.get("targets", F.lit(0)).alias("target"), "taken", "repeats",
    )


def licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    found = license_scan.scan_licenses(documents(spark, base).select("doc_id", "text"))
    labels = F.array_sort(F.array_union("phrase_labels", "template_labels"))
    score = F.when(F.size("template_labels") > 0, 1.0).when(F.size("phrase_labels") > 0, 0.5).otherwise(0.0)
    return found.select(
        "doc_id", "n_words", F.size("phrase_places").cast("long").alias("n_base"),
        F.array_min("phrase_places").cast("long").alias("first_word"), F.array_max("phrase_places").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), score.alias("score"),
    )


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every piece of every document in training sequences of 4096 tokens, with a checksum of its ids."""
    pieces = sequence_packing.pack_documents(documents(spark, base), tokenizer_path())
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return vector_search.nearest_vectors(spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document its class of near-duplicates and how many documents share four fifths of its five-word runs."""
    return shingle_join.find_near_duplicates(documents(spark, base)).select("doc_id", "class_id", "links", "kept")


def without_personal_data(spark: SparkSession, base: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced by surrogates; fails if two values ever shared a surrogate.

    Whoever has the key can undo the replacement.  Without one a random key is used
    and forgotten, so surrogates then differ from run to run.
    """
    key = key or secrets.token_bytes(32)
    replaced = stored(pii_surrogates.replace_personal_data(documents(spark, base).select("doc_id", "text"), key), "replaced-texts")
    if not pii_surrogates.shared_surrogates(replaced).isEmpty():
        raise ValueError("different values share a surrogate; run again with another key")
    return replaced.select("doc_id", "text", F.size("found").alias("n_replaced"), "found")


def text_scores(spark: SparkSession, base: str) -> DataFrame:
    """The log10 probability of every document under a model learned from six of seven folds."""
    docs = documents(spark, base).select("doc_id", "text", (fold("doc_id", 7) != 2).alias("taught"))
    scored = context_mixing.score_texts(docs, "taught")
    return scored.select("doc_id", (~F.col("taught")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every usable embedding on the eight strongest components of all, one row per component."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding")
    model = embedding_whitening.fit_whitening(vectors)
    shares, error, n = [], 0.0, 0
    if model is None:
        white = vectors.limit(0).select("vec_id", F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
    else:
        shares, n = [float(x) / model.total_variance for x in model.variances[:8]], model.count
        error = embedding_whitening.identity_error(vectors, model)
        white = embedding_whitening.whiten_vectors(vectors, model)
    explained = F.array(*(F.lit(x) for x in shares)).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def repetition_report(docs: DataFrame) -> DataFrame:
    """How often words repeat periodically in every document: the number of runs, the strongest one, and digests of all runs and of the text without repetitions."""
    found = periodic_runs.find_runs(docs).withColumn("strongest", F.get(periodic_runs.strongest_first(), F.lit(0)))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    length, period = F.col("strongest.length"), F.col("strongest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", length.alias("length"), period.alias("period"),
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document stand in passages of 20 words or more that occur earlier, and a digest of the rest."""
    found = passage_dedup.remove_repeated_passages(documents(spark, base))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
