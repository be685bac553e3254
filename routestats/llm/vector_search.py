"""Exact search for the vectors with the largest inner products, by vector approximation.

Every vector is first seen as a cell of a coarse grid, which bounds its inner
product with a query from both sides. Exact vectors are then read in the order
of their upper bounds, until no bound left can reach the k-th best result.

Vectors and queries are cut into blocks, and each two blocks meet in one task:
the work is that of a search of all rows, spread evenly, with no row left out
and nothing sent to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 5
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 8192
CELLS = 16
BATCH_QUERIES = 256
_COLUMNS = "query_id long, vec_id long, score long"


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table.column("id").to_numpy(), values.reshape(len(table), len(values) // max(len(table), 1))


def nearest(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, upper: np.ndarray, slack: float, k: int) -> np.ndarray:
    """Places of the ``k`` best vectors for one query; ``upper`` bounds each score from above, at most ``slack`` too high."""
    upper = np.where(ids == query_id, -np.inf, upper)
    n = min(k, len(ids))
    # The k-th largest upper bound, less the slack, is reached by k vectors for certain.
    certain = np.partition(upper, len(ids) - n)[len(ids) - n] - slack
    open_ = np.flatnonzero((upper >= certain) & (upper > -np.inf))
    open_ = open_[np.argsort(-upper[open_], kind="stable")]
    best, scores, begin, step = open_[:0], np.zeros(0, vectors.dtype), 0, max(4 * k, 64)
    while begin < len(open_) and (len(best) < k or upper[open_[begin]] >= scores[-1]):
        read = open_[begin:begin + step]
        best, scores = np.concatenate([best, read]), np.concatenate([scores, vectors[read] @ query])
        order = np.lexsort((ids[best], -scores))[:k]
        best, scores = best[order], scores[order]
        begin, step = begin + step, 2 * step
    return best


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        asked = table.column("is_query")
        query_ids, queries = _matrix(table.filter(asked))
        ids, vectors = _matrix(table.filter(pa.compute.invert(asked)))
        out = []
        if len(ids) and len(query_ids):
            # Sums of products of doubles are exact below 2^53. Otherwise scores are summed in whole numbers, and bounds leave room for rounding.
            length = vectors.shape[1]
            largest = np.abs(vectors).max(initial=1) * np.abs(queries).max(axis=1, initial=1) * max(length, 1)
            room = np.where(largest < 2**52, 0, largest * (length + 8) * 2.0**-51)
            exact, asked_exact = (vectors, queries) if not room.any() else (vectors.astype(np.int64), queries.astype(np.int64))
            low = vectors.min(axis=0)
            width = (vectors.max(axis=0) - low) // CELLS + 1
            corners = low + (vectors - low) // width * width
            for begin in range(0, len(query_ids), BATCH_QUERIES):
                part, spare = queries[begin:begin + BATCH_QUERIES], room[begin:begin + BATCH_QUERIES]
                # Within a cell a component adds at most width - 1 to its corner.
                above, below = np.maximum(part, 0) @ (width - 1), np.minimum(part, 0) @ (width - 1)
                upper = part @ corners.T + (above + spare)[:, None]
                for query_id, query, bounds, slack in zip(query_ids[begin:], asked_exact[begin:], upper, above - below + 2 * spare):
                    best = nearest(ids, exact, query_id, query, bounds, slack, k)
                    out.append((np.full(len(best), query_id), ids[best], (exact[best] @ query).astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       scale: int = 256, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``is_query`` holds, the ``k`` other rows with the largest inner products.

    Each component x counts as floor(``scale`` * x). Ties go to the smaller id. A
    row takes no part if its id or vector is NULL or a component is NULL or not
    finite, and vectors of different lengths are not compared. Rows that share a
    query's id are never its results. Scores must fit 64 bits.
    """
    value = F.col(vector_col)
    infinite = F.lit(float("inf"))
    sound = vectors.where(F.col(id_col).isNotNull() & value.isNotNull() & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)))
    rows = sound.select(F.col(id_col).cast("long").alias("id"), F.transform(
        value, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), F.size(value).alias("length"))
    sizes = vectors.agg(F.count("*").alias("n"), F.count_if(is_query).alias("asks")).head()
    data_blocks, query_blocks = -(-sizes["n"] // BLOCK_VECTORS) or 1, -(-sizes["asks"] // BLOCK_QUERIES) or 1
    number = F.xxhash64("id")
    data = rows.withColumn("data_block", F.pmod(number, F.lit(data_blocks))).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<long>"))).withColumn("is_query", F.lit(False))
    queries = rows.where("asks").withColumn("query_block", F.pmod(number, F.lit(query_blocks))).withColumn(
        "data_block", F.explode(F.sequence(F.lit(0), F.lit(data_blocks - 1)).cast("array<long>"))).withColumn("is_query", F.lit(True))
    found = data.unionByName(queries).groupBy("length", "data_block", "query_block").applyInArrow(_search(k), _COLUMNS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
