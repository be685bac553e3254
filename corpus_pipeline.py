"""From raw documents to packed training sequences.

Each stage works on all that the stage before it kept. Stages return documents
with the columns they came with; the last returns the pieces of the training
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routestats.llm.decontamination import remove_benchmark_passages
from routestats.llm.near_duplicates import drop_near_duplicates
from routestats.llm.packing import pack_documents
from routestats.llm.repeated_text import PASSAGE_WORDS, remove_repeated_text
from routestats.llm.tables import as_documents, stored
from routestats.llm.tokens import read_tokenizer
from routestats.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from routestats.session import new_work_dir
from routestats.sources.tables import table_path


def _recounted(docs: DataFrame) -> DataFrame:
    """The count of characters follows a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not take for toxic."""
    model = train_toxicity(docs, spark.read.parquet(table_path(folder, "labels")))
    return as_documents(score_toxicity(docs, model).where(F.col("score") < THRESHOLD), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages of more than 50 words that occur more than once among them."""
    return _recounted(as_documents(remove_repeated_text(docs, window=PASSAGE_WORDS, by_words=True), docs.columns))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that also stand in the benchmark."""
    return _recounted(remove_benchmark_passages(docs, spark.read.parquet(table_path(folder, "benchmark"))))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the training sequences, with their token ids."""
    return pack_documents(docs.select("doc_id", "text"), read_tokenizer()).select("row.doc_id", "*").drop("row")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_text", without_repeated_text),
    ("decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written and read again by the next stage."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"{work}/{name}")
    return docs
