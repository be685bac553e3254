"""Row filters on swap records: payload present, tokens not excluded, chain enabled.

Lookup lists (exclusions, enabled chains) come from small configuration
tables. When such a list is short it becomes an in-list literal, which reaches
the Parquet scan as a pushed filter or prunes partition folders; beyond
``MAX_INLINE_KEYS`` entries it is joined instead, so nothing unbounded passes
through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routestats.config import MAX_INLINE_KEYS
from routestats.operators.sizing import broadcast_if_bounded

TokenList = DataFrame | Iterable[str] | None


def bounded_values(df: DataFrame, column: str, limit: int = MAX_INLINE_KEYS) -> list | None:
    """Distinct non-NULL values of ``column`` if the table has at most ``limit`` such rows, else None.

    At most ``limit + 1`` rows are fetched (no shuffle); a larger table is left
    to a join by the caller.
    """
    rows = df.select(column).where(F.col(column).isNotNull()).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted({r[0] for r in rows})


def keep_flagged(df: DataFrame, flag: str, drop_flag: bool = True) -> DataFrame:
    """Keep rows whose boolean column ``flag`` is true, evaluating the columns it depends on once.

    A plain ``where`` on a column derived from a parsed payload is pushed below
    the projection by the optimizer, which then repeats the parse once per
    reference inside the filter. Filtering inside a generator keeps the
    projection (and its single parse) below the filter.
    """
    cols = [c for c in df.columns if not (drop_flag and c == flag)]
    rows = F.filter(F.array(F.struct(*df.columns)), lambda r: F.coalesce(r[flag], F.lit(False)))
    return df.select(F.inline(rows)).select(*cols)


def has_request(swaps: DataFrame) -> DataFrame:
    """Keep records that carry a route payload (empty or malformed text still counts)."""
    return swaps.where(F.col("request").isNotNull())


def _token_values(tokens: TokenList) -> tuple[list[str] | None, DataFrame | None]:
    if tokens is None:
        return [], None
    if isinstance(tokens, DataFrame):
        col = "token" if "token" in tokens.columns else tokens.columns[0]
        listed = tokens.select(F.col(col).alias("token"))
        values = bounded_values(listed, "token")
        return values, (listed if values is None else None)
    return sorted({t for t in tokens if t is not None}), None


def exclude_tokens(swaps: DataFrame, tokens: TokenList) -> DataFrame:
    """Drop records whose input or output token is listed, or is NULL.

    Matching is exact (case, white space and Unicode form matter). An empty
    list filters nothing, NULL tokens included.
    """
    values, table = _token_values(tokens)
    if table is None:
        if not values:
            return swaps
        return swaps.where(
            F.col("inputToken").isNotNull()
            & F.col("outputToken").isNotNull()
            & ~F.col("inputToken").isin(values)
            & ~F.col("outputToken").isin(values)
        )
    # A long list: broadcast it when its size allows, so the records (where one
    # token can hold a large share of rows) are not shuffled by token.
    listed = broadcast_if_bounded(table.where(F.col("token").isNotNull()).distinct())
    kept = swaps.where(F.col("inputToken").isNotNull() & F.col("outputToken").isNotNull())
    kept = kept.join(listed.withColumnRenamed("token", "inputToken"), "inputToken", "left_anti")
    kept = kept.join(listed.withColumnRenamed("token", "outputToken"), "outputToken", "left_anti")
    return kept.select(*swaps.columns)


def enabled_chains(chain_config: DataFrame) -> DataFrame:
    """The ``chain_id`` of every chain switched on in the configuration."""
    return chain_config.where(F.col("enabled")).select("chain_id").distinct()


def keep_chains(swaps: DataFrame, chains: DataFrame | Iterable[str] | None, column: str = "chain") -> DataFrame:
    """Keep records of the given chains (a list, or a one-column table of chain ids)."""
    if chains is None:
        return swaps
    if isinstance(chains, DataFrame):
        ids = chains.select(F.col(chains.columns[0]).alias(column))
        values = bounded_values(ids, column)
        if values is None:
            return swaps.join(broadcast_if_bounded(ids.distinct()), column, "left_semi").select(*swaps.columns)
    else:
        values = sorted(set(chains))
    return swaps.where(F.col(column).isin(values))


def keep_swaps(swaps: DataFrame, tokens: TokenList, chains: DataFrame | Iterable[str] | None) -> DataFrame:
    """The records the rollups use: enabled chain, payload present, tokens allowed."""
    return exclude_tokens(has_request(keep_chains(swaps, chains)), tokens)


def project_chain(kept: DataFrame) -> DataFrame:
    """Tag kept records with their chain and keep only what the rollups need."""
    return kept.select(F.col("chain").alias("chain_id"), "date", "hour", "orderId", "request")
