"""Command line for scheduled runs: ``python -m routestats <command> ...``.

Commands:

* ``init``      create the stored tables under ``--warehouse`` where absent;
* ``daily``     load ``--date`` (default: yesterday, UTC) for every enabled chain;
* ``backfill``  load ``--begin`` .. ``--end``, or the last ``--days`` days, in one pass, and write the report if ``--out`` is given;
* ``catchup``   load every day before ``--date`` (default: today, UTC) that has swaps but no successful latest run;
* ``repair``    list stored days that no longer match their swaps, and load them again;
* ``refresh``   recompute the days of listed files that no earlier refresh has seen;
* ``arrivals``  recompute the days of swap files that arrived since the last run (file stream);
* ``report``    check the stored tables and write the dashboard data sets for ``--chain``, or for every chain;
* ``export``    write the stored rollups to ``--out``: the daily table as CSV (``--format csv``) or
  the three rollups as JSON records (``--format json``).

``--chains`` limits a load to some of the enabled chains. Inputs come from ``--swaps`` (a swap table or a ``chain=/date=/hour=`` folder
root) and ``--config`` (a folder holding ``chain_config.parquet`` and
``excluded_tokens.parquet``; ``swap_files.parquet`` for ``refresh``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from routestats.functions.timefmt import relative_day
from routestats.operators.checks import assert_publishable, constraint_violations
from routestats.operators.filters import enabled_chains
from routestats.plans import incremental, load, report
from routestats.plans.warehouse import Warehouse
from routestats.schemas import STORED_TABLE_NAMES
from routestats.session import build_session
from routestats.sources.tables import SourceTables, read_swap_records


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="routestats", description=__doc__.split("\n")[0])
    p.add_argument("command", choices=["init", "daily", "backfill", "catchup", "repair", "refresh", "arrivals", "report", "export"])
    p.add_argument("--warehouse", required=True, help="folder of the stored tables")
    p.add_argument("--swaps", help="swap records: a table or a chain=/date=/hour= folder root")
    p.add_argument("--config", help="folder with chain_config.parquet and excluded_tokens.parquet")
    p.add_argument("--date", help="day to load, YYYY-MM-DD (default: yesterday, UTC)")
    p.add_argument("--begin", help="first day of a backfill, YYYY-MM-DD")
    p.add_argument("--end", help="last day of a backfill, YYYY-MM-DD")
    p.add_argument("--days", type=int, help="load so many days up to yesterday (UTC) instead of --begin and --end")
    p.add_argument("--chains", help="enabled chains to load, separated by commas (default: all)")
    p.add_argument("--chain", help="chain of a report (default: every stored chain, each in a folder of its own)")
    p.add_argument("--out", help="output folder of a report or export")
    p.add_argument("--format", choices=["csv", "json"], default="json", help="export format")
    p.add_argument("--master", help="Spark master (default: from the environment)")
    return p


def _inputs(spark, args) -> load.LoadInputs:
    if not args.swaps or not args.config:
        raise SystemExit("--swaps and --config are required for loads")
    config = SourceTables(spark, args.config)
    chains = [r.chain_id for r in enabled_chains(config.chain_config()).where("chain_id is not null").collect()]
    if args.chains:
        wanted = set(args.chains.split(","))
        if wanted - set(chains):
            raise SystemExit(f"not enabled: {', '.join(sorted(wanted - set(chains)))}")
        chains = sorted(wanted)
    return load.LoadInputs(read_swap_records(spark, args.swaps), config.excluded_tokens(), chains)


def _publish(wh: Warehouse, args) -> None:
    """Check the stored tables, then write the data sets of one chain, or of each."""
    tables = {name: wh.read(name) for name in STORED_TABLE_NAMES}
    assert_publishable(constraint_violations(tables))
    rollups = [tables[f"dex_usage_{grain}"] for grain in ("hourly", "daily", "total")]
    if args.chain:
        report.write_report(report.report_dataset(*rollups, args.chain, args.date), args.out)
        return
    for row in rollups[1].select("chain_id").distinct().orderBy("chain_id").collect():
        report.write_report(report.report_dataset(*rollups, row.chain_id, args.date), f"{args.out.rstrip('/')}/{row.chain_id}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    wh = Warehouse(spark, args.warehouse)
    if args.command == "init":
        wh.init_tables().show()
    elif args.command == "daily":
        day = args.date or relative_day(dt.datetime.now(dt.timezone.utc).date(), 1).isoformat()
        load.daily_run(spark, wh, _inputs(spark, args), day).show()
    elif args.command == "backfill":
        yesterday = relative_day(dt.datetime.now(dt.timezone.utc).date(), 1)
        begin, end = (yesterday - dt.timedelta(days=args.days - 1), yesterday) if args.days else (args.begin, args.end)
        load.backfill(spark, wh, _inputs(spark, args), begin, end).show()
        if args.out:
            _publish(wh, args)
    elif args.command == "catchup":
        load.catch_up(spark, wh, _inputs(spark, args), args.date or dt.datetime.now(dt.timezone.utc).date()).show()
    elif args.command == "repair":
        load.repair_stale_days(spark, wh, _inputs(spark, args)).show()
    elif args.command == "refresh":
        files = SourceTables(spark, args.config).swap_files()
        incremental.incremental_refresh(spark, wh, _inputs(spark, args), files).groupBy("chain_id", "date").count().show()
    elif args.command == "arrivals":
        out = incremental.refresh_from_arrivals(spark, wh, _inputs(spark, args), args.swaps)
        out.groupBy("chain_id", "date").count().show()
    elif args.command == "report":
        if not args.out:
            raise SystemExit("--out is required for report")
        _publish(wh, args)
    elif args.command == "export":
        if not args.out:
            raise SystemExit("--out is required for export")
        assert_publishable(constraint_violations({name: wh.read(name) for name in STORED_TABLE_NAMES}))
        if args.format == "csv":
            report.export_csv(wh.read("dex_usage_daily"), args.out)
        else:
            report.export_json({name: wh.read(name) for name in report.ROLLUP_TABLES}, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
