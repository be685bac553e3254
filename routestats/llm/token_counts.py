"""Exact token totals for every context limit, from a histogram of encoded lengths.

Documents are counted by their length in tokens once. All later answers are
sums over that table, which has at most one row for each length up to the
longest document's: how many documents and tokens there are, which share of the
documents fits a limit, and how many tokens remain if each document is cut at it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routestats.llm.hashing import slabs
from routestats.llm.tokens import word_encoder

SLAB_BYTES = 4 << 20


def _lengths(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition)
        for slab in slabs(batches, 0, SLAB_BYTES):
            tokens, documents = np.unique(np.diff(encode(slab.column(0))[1]), return_counts=True)
            yield pa.record_batch([pa.array(tokens), pa.array(documents)], names=["n_tokens", "n_documents"])

    return run


def length_histogram(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """(n_tokens, n_documents): how many documents encode to each length. NULL and empty texts have length 0."""
    return (docs.select(F.col(text_col).cast("string")).mapInArrow(_lengths(tokenizer), "n_tokens long, n_documents long")
            .groupBy("n_tokens").agg(F.sum("n_documents").alias("n_documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, as a context limit: what fits and what is left.

    ``n_documents`` have exactly that length, ``n_longer`` exceed it, and
    ``share_fitting`` of all documents do not: the limit is the quantile of that
    share. ``tokens_cut`` is the number of tokens left when every document is cut
    at the limit, ``tokens_total`` the number without one. An empty histogram
    gives no rows.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    above = histogram.select(
        "n_tokens", "n_documents",
        F.coalesce(F.sum("n_documents").over(longer), F.lit(0)).alias("n_longer"),
        F.coalesce(F.sum(F.col("n_documents") * F.col("n_tokens")).over(longer), F.lit(0)).alias("tokens_longer"))
    totals = histogram.agg(F.sum("n_documents").alias("documents"), F.sum(F.col("n_documents") * F.col("n_tokens")).alias("tokens_total"))
    return above.join(F.broadcast(totals)).select(
        F.col("n_tokens").alias("context_limit"), "n_documents", "n_longer",
        (1 - F.col("n_longer") / F.col("documents")).alias("share_fitting"),
        (F.col("tokens_total") - F.col("tokens_longer") + F.col("n_longer") * F.col("n_tokens")).alias("tokens_cut"), "tokens_total")
