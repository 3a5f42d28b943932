"""Command line for the batch jobs.

    python -m tickerlake process --raw RAW --out TABLE [--format parquet|json]
    python -m tickerlake incremental --landed FOLDER --out TABLE --state STATE
    python -m tickerlake report NAME --table TABLE [--year Y] [--month M]
                                [--day YYYY-MM-DD] [--results PATH] [--format csv]
    python -m tickerlake register --table TABLE [--database DB] [--name NAME]
    python -m tickerlake compact --table TABLE

``process`` runs the ETL once and prints the stage counts; ``incremental``
processes files landed since its previous run; ``report`` runs one report
over the processed table and prints it or exports it; ``register`` declares
the catalog table and recovers its partitions; ``compact`` merges the small files
that appends left in the processed table.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from tickerlake.plans import etl, reports
from tickerlake.schemas import LANDED_QUOTE_SCHEMA
from tickerlake.session import ensure_utc
from tickerlake.sources import compaction, lake, raw_zone
from tickerlake.streaming import incremental

# Report name -> (function, parameters it takes).
REPORTS = {
    "latest_price_groups": (reports.latest_price_groups, ("year", "month")),
    "latest_price": (reports.latest_price, ("year", "month")),
    "top_movers": (reports.top_movers, ("day",)),
    "sector_summary": (reports.sector_summary, ("year",)),
    "sector_summary_approx": (reports.sector_summary_approx, ("year",)),
    "portfolio_risk": (reports.portfolio_risk, ("year",)),
    "high_risk_alerts": (reports.high_risk_alerts, ("year",)),
    "trend_signals": (reports.trend_signals, ("year",)),
    "golden_cross": (reports.golden_cross, ("year",)),
    "top_volume_spikes": (reports.top_volume_spikes, ("year",)),
    "partition_stats": (reports.partition_stats, ()),
    "partition_stats_approx": (reports.partition_stats_approx, ()),
    "weekly_ticks": (reports.weekly_ticks, ("year",)),
    "weekly_returns": (reports.weekly_returns, ("year",)),
    "week_open_close": (reports.week_open_close, ("year",)),
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tickerlake")
    sub = p.add_subparsers(dest="command", required=True)
    proc = sub.add_parser("process", help="raw quotes to the processed table")
    proc.add_argument("--raw", required=True)
    proc.add_argument("--out", required=True)
    proc.add_argument("--format", default="parquet", choices=["parquet", "json"])
    proc.add_argument("--mode", default="overwrite", choices=["overwrite", "append"])
    inc = sub.add_parser("incremental", help="process newly landed quote files")
    inc.add_argument("--landed", required=True)
    inc.add_argument("--out", required=True)
    inc.add_argument("--state", required=True)
    inc.add_argument("--format", default="parquet", choices=["parquet", "json"])
    rep = sub.add_parser("report", help="run one report over the processed table")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--table", required=True)
    rep.add_argument("--year", type=int)
    rep.add_argument("--month", type=int)
    rep.add_argument("--day")
    rep.add_argument("--results")
    rep.add_argument("--format", default="csv")
    rep.add_argument("--rows", type=int, default=50)
    reg = sub.add_parser("register", help="declare the catalog table over a location")
    reg.add_argument("--table", required=True)
    reg.add_argument("--database", default=lake.DEFAULT_DATABASE)
    reg.add_argument("--name", default=lake.DEFAULT_TABLE)
    com = sub.add_parser("compact", help="merge small files of the processed table")
    com.add_argument("--table", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tickerlake-{args.command}").getOrCreate()
    ensure_utc(spark)
    if args.command == "process":
        if args.format == "json":
            raw = raw_zone.parse_raw_files(raw_zone.read_raw_files(spark, args.raw))
        else:
            raw = spark.read.schema(LANDED_QUOTE_SCHEMA).format(args.format).load(args.raw)
        counts = etl.process_quotes(raw, args.out, args.mode)
        print(json.dumps(counts.__dict__))
    elif args.command == "incremental":
        incremental.process_incremental(spark, args.landed, args.out, args.state, args.format)
    elif args.command == "report":
        fn, params = REPORTS[args.name]
        values = {"year": args.year, "month": args.month, "day": args.day}
        missing = [k for k in params if values[k] is None]
        if missing:
            print(f"{args.name} needs --{' --'.join(missing)}", file=sys.stderr)
            return 2
        result = fn(lake.read_processed(spark, args.table), *[values[k] for k in params])
        if args.results:
            lake.export_report(result, args.results, args.format)
        else:
            result.show(args.rows, truncate=False)
    elif args.command == "register":
        lake.register_table(spark, args.table, args.database, args.name)
    elif args.command == "compact":
        compaction.compact_table(spark, args.table)
    return 0
