"""The command line runs loads and the report against folders, as a scheduler would call it."""

from __future__ import annotations

import json
import os

from conftest import swaps_frame

from routestats.__main__ import main


def test_init_daily_backfill_and_report(spark, tmp_path, golden_rows):
    swaps = str(tmp_path / "swaps")
    swaps_frame(spark, golden_rows).drop("source_file").write.partitionBy("chain", "date", "hour").parquet(swaps)
    config = tmp_path / "config"
    spark.createDataFrame([("bsc", "BNB", True, None), ("eth", "Ethereum", True, None), ("arb", "Arbitrum", False, None)],
                          "chain_id string, display_name string, enabled boolean, listed_since date"
                          ).write.parquet(str(config / "chain_config.parquet"))
    spark.createDataFrame([("X", "test token", None)], "token string, note string, added_on date").write.parquet(
        str(config / "excluded_tokens.parquet"))
    wh = str(tmp_path / "wh")
    common = ["--warehouse", wh, "--swaps", swaps, "--config", str(config)]
    assert main(["init", "--warehouse", wh]) == 0
    assert main(["daily", *common, "--date", "2024-01-01"]) == 0
    assert main(["backfill", *common, "--begin", "2024-01-01", "--end", "2024-01-02"]) == 0
    out = str(tmp_path / "report")
    assert main(["report", "--warehouse", wh, "--chain", "bsc", "--out", out]) == 0
    summary = [json.loads(line) for f in os.listdir(os.path.join(out, "summary")) if f.endswith(".json")
               for line in open(os.path.join(out, "summary", f))]
    assert summary == [{"chain_id": "bsc", "total_usage": 8, "total_orders": 5, "dex_count": 3}]
    assert main(["export", "--warehouse", wh, "--format", "csv", "--out", str(tmp_path / "csv")]) == 0
    assert main(["export", "--warehouse", wh, "--format", "json", "--out", str(tmp_path / "json")]) == 0
    assert spark.read.csv(str(tmp_path / "csv" / "rows")).count() == 6
    assert sorted(os.listdir(tmp_path / "json")) == ["dex_usage_daily", "dex_usage_hourly", "dex_usage_total"]
    log = spark.read.parquet(os.path.join(wh, "etl_run_log")).orderBy("run_id").collect()
    assert [(r.run_id, r.chain_id, str(r.run_date)) for r in log] == [
        (1, "bsc", "2024-01-01"), (2, "eth", "2024-01-01"), (3, "bsc", "2024-01-01"), (4, "eth", "2024-01-01"),
        (5, "bsc", "2024-01-02"), (6, "eth", "2024-01-02"),
    ]
