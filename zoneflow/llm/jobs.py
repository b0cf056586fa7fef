"""Whole corpus jobs: each reads its tables below a folder and returns the operator's result as columns to keep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.decontaminate import find_contamination
from zoneflow.llm.language import UNDETERMINED, fit_languages, identify_languages
from zoneflow.llm.licenses import find_licenses
from zoneflow.llm.lines import remove_repeated_lines
from zoneflow.llm.nearest import top_inner_products, whole_numbers
from zoneflow.llm.packing import pack_documents
from zoneflow.llm.pages import extract_main_text
from zoneflow.llm.resampling import resample
from zoneflow.llm.secret_scan import find_secrets
from zoneflow.llm.simhash import near_duplicates
from zoneflow.llm.token_counts import count_tokens
from zoneflow.llm.toxicity import fit_toxicity, score_toxicity
from zoneflow.llm.whitening import whiten
from zoneflow.sources.tables import read_table

#: Chance from which on a text counts as toxic.
TOXIC_FROM = 0.3
#: Tokens that fit a model's context.
CONTEXT_TOKENS = 4096
#: Added to whole-numbered embeddings before whitening.
EMBEDDING_OFFSET = 1_000_000
BASE_SECRETS = ("assign", "access", "hex")


def fold(folds: int) -> Column:
    """Number of the fold a document belongs to, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones outside fold 1 of 3, which is held out."""
    documents = read_table(spark, tables_dir, "documents")
    found = identify_languages(documents, fit_languages(documents.where(fold(3) != 1)))
    return found.select(
        "doc_id",
        (fold(3) == 1).alias("held_out"),
        F.coalesce("nearest_language", F.lit(UNDETERMINED)).alias("lang_pred"),
        F.col("similarity").alias("score"),
        "rejected",
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, most_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("hit_ranges", F.lit(0).cast("long"), lambda total, one: total + one["last"] - one["first"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda one: one["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(secrets: Column | str) -> Column:
        return F.concat_ws(",", F.transform(secrets, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])))

    base = F.filter("secrets", lambda one: one["kind"].isin(*BASE_SECRETS))
    return found.select("doc_id", *map(number, BASE_SECRETS), F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_inner_products(whole_numbers(read_table(spark, tables_dir, "embeddings")), F.col("vec_id") % 20 == 0, count=20)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each part of every document lies in training windows of 1024 tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), window_tokens=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in the documents."""
    return find_licenses(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside fold 2 of 4, which is held out."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = score_toxicity(documents, fit_toxicity(documents, labels.where(fold(4) != 2)))
    return scored.select(
        "doc_id", (fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that repeat an earlier line of the corpus."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 4096 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents")).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark items."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened coordinates of every embedding."""
    numbers = whole_numbers(read_table(spark, tables_dir, "embeddings"))
    return whiten(numbers.withColumn("vector", F.transform("vector", lambda x: x + EMBEDDING_OFFSET)), components=32)
