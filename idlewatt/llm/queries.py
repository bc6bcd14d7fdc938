"""Corpus operators with default settings, applied to full tables in a data directory.

Every query is called as ``name(spark, data_dir)``. The directory contains ``documents.parquet``
and, for the queries that need them, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from idlewatt.llm.decontamination import contamination_report
from idlewatt.llm.fingerprints import build_lexicon, fingerprint_texts
from idlewatt.llm.language import fit_languages, identify_languages
from idlewatt.llm.licenses import scan_licenses
from idlewatt.llm.near_duplicates import near_duplicate_groups
from idlewatt.llm.packing import chunk_documents, pack_pieces, estimate_num_shards
from idlewatt.llm.quality import fit_quality_model, score_quality
from idlewatt.llm.surrogates import replace_personal_data
from idlewatt.llm.token_counts import count_tokens, load_pieces

log = logging.getLogger(__name__)

MIN_QUALITY_SCORE = 0.3
# When logging its configuration, Spark redacts values whose key contains "secret".
SURROGATE_KEY_SETTING = "spark.idlewatt.surrogates.secret"
DEFAULT_SURROGATE_KEY = "idlewatt"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a Parquet file or directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. The public default lets anyone verify guessed values."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so surrogates come from a public key", SURROGATE_KEY_SETTING
        )
    return key or DEFAULT_SURROGATE_KEY


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, excluding the 25% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    model = fit_languages(docs.filter(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document with surrogates."""
    return replace_personal_data(_read_texts(spark, data_dir), get_surrogate_key(spark))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training without labels from the 20% ``held_out`` split."""
    texts = _read_texts(spark, data_dir)
    held_out = _fold_id(5) == 0
    model = fit_quality_model(
        texts, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(texts, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        "n_lines",
        "line_scores",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and Jaccard similarity >= 0.75."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark items, either verbatim or with substituted values."""
    return contamination_report(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in 2048-token sequences and a checksum of its token IDs."""
    texts = _read_texts(spark, data_dir)
    chunks = chunk_documents(texts).withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(chunks, estimate_num_shards(texts))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a corpus-wide lexicon."""
    texts = _read_texts(spark, data_dir)
    return fingerprint_texts(texts, build_lexicon(texts))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model of the 32,000-piece vocabulary."""
    return count_tokens(_read_texts(spark, data_dir), load_pieces()).drop("text")


QUERIES = (
    document_licenses,
    document_languages,
    pseudonymised_documents,
    document_quality,
    near_duplicates,
    benchmark_contamination,
    packing_plan,
    document_fingerprints,
    document_token_counts,
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
