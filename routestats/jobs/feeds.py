"""Jobs over the JSON-lines feed and the file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routestats.operators import filters, rollups, routes
from routestats.plans import ingest
from routestats.session import new_work_dir
from routestats.sources import lines as L
from routestats.sources.swaps import union_sources as _union
from routestats.sources.tables import SourceTables

# Data files are '*.parquet' whose name starts with neither '.' nor '_' (no markers or side files).
DATA_FILE_NAME = r"^[^._][^/]*\.parquet$"

# Folder segments of a swap file path: chain=<c>/date=<YYYY-MM-DD>/hour=<hh>/.
PARTITION_PATH = r"(?:^|/)chain=([^/]+)/date=(\d{4}-\d{2}-\d{2})/hour=(\d+)/"


def scan_ndjson(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line that is one JSON object, as a swap record; repeated deliveries kept."""
    return L.scan_ndjson_lines(SourceTables(spark, root).swap_lines())


def ingest_swap_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accepted feed lines written as partitioned swap records (rejects quarantined), read back."""
    work = new_work_dir(spark, "ingest-lines")
    ingest.ingest_lines(SourceTables(spark, root).swap_lines(), f"{work}/records", f"{work}/quarantine")
    return ingest.read_records(spark, f"{work}/records").select(*L.RECORD_COLUMNS)


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Parquet swaps and the feed's records in one relation, columns matched by name."""
    t = SourceTables(spark, root)
    parquet = t.swaps().drop("source_file")
    ndjson = L.scan_ndjson_lines(t.swap_lines())
    return _union([parquet, ndjson], labels=["parquet", "ndjson"])


def usage_daily_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup over Parquet swaps plus de-duplicated feed records."""
    t = SourceTables(spark, root)
    records = _union([t.swaps().drop("source_file"), L.accepted_records(t.swap_lines()).drop("line")])
    kept = filters.keep_swaps(records, t.excluded_tokens(), filters.enabled_chains(t.chain_config()))
    return rollups.usage_daily(routes.route_legs(kept))


def partition_date(spark: SparkSession, root: str) -> DataFrame:
    """Chain, date and hour read from each listed file's folder path."""
    files = SourceTables(spark, root).swap_files()
    chain = F.regexp_extract("file_path", PARTITION_PATH, 1)
    date = F.try_to_date(F.regexp_extract("file_path", PARTITION_PATH, 2), "yyyy-MM-dd")
    hour = F.regexp_extract("file_path", PARTITION_PATH, 3).try_cast("int")
    out = files.select("file_path", chain.alias("chain"), date.alias("date"), hour.alias("hour"))
    return out.where(F.col("file_path").rlike(PARTITION_PATH) & F.col("date").isNotNull())


def late_files(spark: SparkSession, root: str, grace_hours: int = 25) -> DataFrame:
    """Data files that landed more than a day after their hour ended."""
    files = SourceTables(spark, root).swap_files()
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    hour_end = F.unix_micros(F.col("date").cast("timestamp")) + (F.col("hour").cast("long") + 1) * 3_600_000_000
    landed = F.unix_micros(F.col("modified_at").cast("timestamp"))
    data = files.where(name.rlike(DATA_FILE_NAME))
    late = data.where(landed > hour_end + (grace_hours - 1) * 3_600_000_000)
    return late.select("file_path", "chain", "date", "hour", ((landed - hour_end) / F.lit(3.6e9)).alias("lag_hours"))


LATE_FILES_SQL = """
SELECT file_path, chain, date, hour,
       (epoch(modified_at) - epoch(CAST(date AS TIMESTAMP)) - 3600 * (hour + 1)) / 3600.0 AS lag_hours
FROM swap_files
WHERE regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^[^._][^/]*\\.parquet$')
  AND modified_at > CAST(date AS TIMESTAMP) + (hour + 25) * INTERVAL 1 HOUR
"""


PARTITION_DATE_SQL = r"""
SELECT file_path, regexp_extract(file_path, '(?:^|/)chain=([^/]+)/date=(\d{4}-\d{2}-\d{2})/hour=(\d+)/', 1) AS chain,
       TRY_CAST(regexp_extract(file_path, '(?:^|/)chain=([^/]+)/date=(\d{4}-\d{2}-\d{2})/hour=(\d+)/', 2) AS DATE) AS date,
       TRY_CAST(regexp_extract(file_path, '(?:^|/)chain=([^/]+)/date=(\d{4}-\d{2}-\d{2})/hour=(\d+)/', 3) AS INTEGER) AS hour
FROM swap_files
WHERE regexp_matches(file_path, '(?:^|/)chain=([^/]+)/date=(\d{4}-\d{2}-\d{2})/hour=(\d+)/')
  AND TRY_CAST(regexp_extract(file_path, '(?:^|/)chain=([^/]+)/date=(\d{4}-\d{2}-\d{2})/hour=(\d+)/', 2) AS DATE) IS NOT NULL
"""
