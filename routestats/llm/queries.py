"""The corpus operators applied to the tables of a data folder, with their production settings.

Each function takes (spark, folder) and returns one row per document, page,
piece or query with small columns that tell exactly what the operator did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routestats.llm.collocations import collocations
from routestats.llm.decontamination import benchmark_passages
from routestats.llm.jaccard_join import similar_texts
from routestats.llm.language_model import score_documents
from routestats.llm.licences import licence_digests, scan_licences
from routestats.llm.main_text import extract_main_text
from routestats.llm.near_duplicates import near_duplicates
from routestats.llm.packing import pack_documents
from routestats.llm.repeated_text import remove_repeated_text
from routestats.llm.token_counts import context_limits, length_histogram
from routestats.llm.tokens import read_tokenizer
from routestats.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from routestats.llm.vector_search import top_inner_products
from routestats.sources.tables import table_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without its repeated 400-byte strings."""
    return remove_repeated_text(_documents(spark, folder)).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document. A quarter of the documents, by a checksum of the id, is held out from training."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_toxicity(docs, spark.read.parquet(table_path(folder, "labels")).where(~held_out))
    return score_toxicity(docs, model).select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = benchmark_passages(_documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"] + 1)
    return found.select("row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(_documents(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(_documents(spark, folder), read_tokenizer()).select(
        "row.doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model. A seventh of the documents, by a checksum of the id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_documents(_documents(spark, folder), ~held_out)
    return scores.select("row.doc_id", *[c for c in scores.columns if c != "row"]).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    texts = extract_main_text(spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html"))
    return texts.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "embedding")
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences that documents are or contain."""
    return scan_licences(_documents(spark, folder), licence_digests(spark))


def context_totals(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents and tokens fit each context limit."""
    return context_limits(length_histogram(_documents(spark, folder), read_tokenizer()))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of two to four words of each language."""
    return collocations(spark.read.parquet(table_path(folder, "documents")).select("lang", "text"))


def similar_components(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that each document is similar to, directly or through others, at 80 % of shared shingles."""
    return similar_texts(_documents(spark, folder))
