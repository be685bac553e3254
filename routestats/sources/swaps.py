"""Selecting swap records by chain and day, and combining sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routestats.functions.timefmt import parse_bound
from routestats.operators.frames import union_all
from routestats.schemas import SWAP_STORED
from routestats.sources.tables import read_swap_records


def read_chain_folders(spark: SparkSession, root: str, chains: Sequence[str], begin: str | None = None,
                       end: str | None = None) -> DataFrame:
    """Records under ``<root>/chain=<c>/date=<d>/hour=<h>/`` for the given chains, optionally whole days.

    Only the chosen chains' folders are listed (with ``basePath`` so the folder
    values still become columns), which matters when the root holds millions
    of files; the day range then prunes date folders. Chains without a folder
    give no rows instead of failing the read.
    """
    frames = []
    for chain in sorted(set(chains)):
        try:
            frame = spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/chain={chain}")
        except AnalysisException:
            continue  # no folder for this chain: it simply has no records
        frames.append(read_swap_records(spark, root, frame=frame))
    if not frames:
        return spark.createDataFrame([], SWAP_STORED)
    records = union_all(frames)
    if begin is not None or end is not None:
        records = scan_date_range(records, begin or end, end or begin)
    return records


def scan_partitioned(swaps: DataFrame, chain: str) -> DataFrame:
    """Every record of one chain; on a folder layout the filter prunes other chains' folders."""
    return swaps.where(F.col("chain") == F.lit(chain))


def scan_date_range(swaps: DataFrame, begin: str, end: str) -> DataFrame:
    """Records of whole days from ``begin``'s date to ``end``'s date, inclusive.

    Bounds must read ``YYYY-MM-DD HH:MM:SS`` and ``begin`` may not be after
    ``end``; the predicate is on the ``date`` column only, so it prunes date
    folders (or Parquet row groups) before any record is read.
    """
    b, e = parse_bound(begin), parse_bound(end)
    if b > e:
        raise ValueError(f"begin {begin} is after end {end}")
    return swaps.where(F.col("date").between(F.lit(b.date()), F.lit(e.date())))


def union_sources(sources: Sequence[DataFrame], label: str | None = None, labels: Sequence[str] | None = None) -> DataFrame:
    """UNION ALL of swap relations, matching columns by name; repeats are kept.

    An empty list is an error. With ``labels``, a ``source`` column tells each
    row's origin.
    """
    if not sources:
        raise ValueError("union_sources needs at least one source")
    parts = list(sources)
    if labels is not None:
        if len(labels) != len(parts):
            raise ValueError("one label per source is required")
        parts = [df.withColumn(label or "source", F.lit(name)) for df, name in zip(parts, labels)]
    return union_all(parts, allow_missing=True)
