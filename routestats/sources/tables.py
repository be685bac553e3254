"""Reading the input tables of a data folder.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``, a
file or a folder of files): the swap records, their file listing, the JSON-lines
feed, the run configuration and the stored rollup and log tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routestats.schemas import CHAIN_CONFIG, EXCLUDED_TOKENS, SWAP_COLUMNS, SWAP_RECORD


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class SourceTables:
    """Named access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def swaps(self) -> DataFrame:
        return spread_scan(read_swap_records(self.spark, self.path("swaps")))

    def swap_files(self) -> DataFrame:
        return self.table("swap_files")

    def swap_lines(self) -> DataFrame:
        return spread_scan(self.table("swap_lines"))

    def excluded_tokens(self) -> DataFrame:
        return self.spark.read.schema(EXCLUDED_TOKENS).parquet(self.path("excluded_tokens"))

    def chain_config(self) -> DataFrame:
        return self.spark.read.schema(CHAIN_CONFIG).parquet(self.path("chain_config"))

    def hourly(self) -> DataFrame:
        return self.table("dex_usage_hourly")

    def daily(self) -> DataFrame:
        return self.table("dex_usage_daily")

    def total(self) -> DataFrame:
        return self.table("dex_usage_total")

    def run_log(self) -> DataFrame:
        return self.table("etl_run_log")


def spread_scan(df: DataFrame) -> DataFrame:
    """Deal a scan round-robin over every core when its files give fewer splits than cores.

    Parsing JSON payloads dominates the work on swap records. A large input
    arrives in far more splits than cores and is left alone; a few big files
    with one row group each would otherwise be parsed by one task apiece.
    Filters and column pruning are still pushed below the repartition into the
    scan. Only call this on a plain scan: counting its splits runs no job.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_swap_records(spark: SparkSession, path: str, keep_source_file: bool = True,
                      frame: DataFrame | None = None) -> DataFrame:
    """Swap records from Parquet with their chain, date and hour.

    ``path`` is either a table that carries ``chain``/``date``/``hour`` as
    columns or a root laid out as ``chain=<c>/date=<d>/hour=<h>/`` folders, whose
    values become columns by partition discovery (so filters on them prune
    folders). ``source_file`` is the file a row came from. ``frame`` is an
    already opened read of ``path`` (for instance of selected folders only).
    """
    df = frame if frame is not None else spark.read.parquet(path)
    missing = [c for c in SWAP_COLUMNS if c not in df.columns]
    for name in missing:
        df = df.withColumn(name, F.lit(None).cast(SWAP_RECORD[name].dataType))
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SWAP_RECORD.fields]
    if keep_source_file:
        source = F.col("source_file") if "source_file" in df.columns else F.col("_metadata.file_path")
        cols.append(source.cast("string").alias("source_file"))
    return df.select(cols)
