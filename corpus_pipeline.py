"""From raw documents to packed training windows, in stages that are each written before the next one reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.decontaminate import remove_contamination
from zoneflow.llm.jobs import TOXIC_FROM, fold
from zoneflow.llm.lines import remove_repeated_lines
from zoneflow.llm.packing import pack_documents
from zoneflow.llm.simhash import near_duplicates
from zoneflow.llm.toxicity import fit_toxicity, score_toxicity
from zoneflow.session import run_folder
from zoneflow.sources.tables import read_table


def keep_civil(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labels outside fold 2 of 4, doesn't call toxic."""
    model = fit_toxicity(documents, read_table(spark, tables_dir, "labels").where(fold(4) != 2))
    toxic = score_toxicity(documents, model).where(F.col("toxicity") >= TOXIC_FROM).select("doc_id").distinct()
    return documents.join(toxic, "doc_id", "left_anti").select(documents.columns)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one."""
    return remove_repeated_lines(documents)


def keep_one_of_each(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; one without an id only if none has one.

    Rows are told apart by their place in the files they are read from, so repeated ids count as copies or not by
    their texts.  `documents` must therefore come straight from Parquet files.
    """
    place = ["_metadata.file_path", "_metadata.row_index"]
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *place)
    groups = near_duplicates(documents.select(key.alias("doc_id"), "text"), shingle_words=3, most_bits=3)
    kept = groups.where("doc_id = component_id").select("doc_id.file_path", "doc_id.row_index")
    return documents.select("*", *place).join(kept, ["file_path", "row_index"], "left_semi").select(documents.columns)


def cut_benchmarks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    return remove_contamination(documents, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces in training windows of 1024."""
    return pack_documents(documents, window_tokens=1024)


STAGES = [
    ("toxicity", keep_civil),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", cut_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return what the last one gives."""
    folder = run_folder(spark, "corpus")
    rows = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, rows, tables_dir).write.parquet(f"{folder}/{name}")
        rows = spark.read.parquet(f"{folder}/{name}")
    return rows
