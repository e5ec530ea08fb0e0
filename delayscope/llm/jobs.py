"""Named corpus jobs over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.llm.decontamination import benchmark_leaks
from delayscope.llm.language_model import score_texts
from delayscope.llm.languages import fit_languages, predict_languages
from delayscope.llm.licenses import scan_licenses
from delayscope.llm.line_templates import drop_recurring_lines
from delayscope.llm.mixing import mix_sources
from delayscope.llm.near_duplicates import near_duplicates
from delayscope.llm.packing import pack_documents, tokenizer_path
from delayscope.llm.repeats import repeated_passages
from delayscope.llm.sharding import shard_plan
from delayscope.llm.similar_vectors import similar_vectors
from delayscope.sources.tables import table_path

SHARDS = 24


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string")) % folds


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document, to decide what may be trained on."""
    return scan_licenses(_read(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(_read(spark, tables_dir, "documents"), shingle_words=2)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines whose template recurs across documents."""
    return drop_recurring_lines(_read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the labels is held out of training."""
    docs = _read(spark, tables_dir, "documents")
    held_out = _fold(4) == 2
    model = fit_languages(docs.filter(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "fit")


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of them is held out of training."""
    scored = score_texts(_read(spark, tables_dir, "documents"), "crc32(cast(doc_id as string)) % 5 <> 1")
    return scored.select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_with_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and which."""
    return benchmark_leaks(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    return repeated_passages(_read(spark, tables_dir, "documents"), length=400)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a weighted mix of the sources takes every document."""
    mix = mix_sources(_read(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document, shards even in rows."""
    plan = shard_plan(_read(spark, tables_dir, "documents"), SHARDS)
    return plan.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "curve")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return similar_vectors(_read(spark, tables_dir, "embeddings"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    packed = pack_documents(_read(spark, tables_dir, "documents"), tokenizer_path())
    return packed.select("doc_id", "piece", "start", "length", F.col("checksum").alias("ids_crc32"), "sequence_id", "offset")
