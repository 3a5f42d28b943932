"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<name>.parquet``) and returns the job's result as a DataFrame.

Jobs that write (the ETL, sinks, catalog registration) write below the
session's shared checkpoint folder, in a fresh location per run, and return
what they read back from it.  Report parameters default to the values of the
quote period the tables cover (January 2026) and can be overridden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import cleaning, indicators, lateness, monitoring, quotes
from tickerlake.plans import audit, daily, etl, reports, weekly
from tickerlake.schemas import LANDED_QUOTE_SCHEMA
from tickerlake.session import ensure_utc, fresh_location, read_table
from tickerlake.sources import lake, messages, raw_zone

REPORT_YEAR = 2026
REPORT_MONTH = 1
REPORT_DAY = "2026-01-15"


def raw_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw quotes table, read with the declared raw schema."""
    ensure_utc(spark)
    return read_table(spark, tables_dir, "quotes_raw", LANDED_QUOTE_SCHEMA)


def processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed ticks computed from the raw quotes (lazy)."""
    return etl.processed_ticks(raw_quotes(spark, tables_dir))


# ---- cleaning -------------------------------------------------------------

def clean_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean tick per ticker and UTC instant, with calendar columns."""
    return cleaning.clean_quotes(raw_quotes(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw quotes with ticker, close (not NaN), timestamp and volume present."""
    return cleaning.drop_incomplete(raw_quotes(spark, tables_dir))


def filter_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw quotes whose close, open and volume are above zero."""
    return cleaning.filter_positive(raw_quotes(spark, tables_dir))


def dedupe_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw quote per normalised ticker and parsed instant (fixed survivor)."""
    typed = cleaning.typed_quotes(raw_quotes(spark, tables_dir))
    keyed = typed.where(F.col("ticker").isNotNull() & F.col("timestamp").isNotNull())
    return cleaning.dedupe_ticks(keyed)


def cast_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw fields; nothing dropped, bad values become null."""
    return cleaning.cast_types(raw_quotes(spark, tables_dir)).select(
        "ticker", "timestamp", "open", "high", "low", "close", "volume", "market_cap"
    )


def normalize_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw ticker text with its trimmed, upper-cased form."""
    raw = raw_quotes(spark, tables_dir).where(F.col("ticker").isNotNull())
    distinct = raw.select(F.col("ticker").alias("raw_ticker")).distinct()
    return distinct.withColumn("ticker", cleaning.normalize_ticker_col("raw_ticker"))


def normalize_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw sector text with its title-cased form."""
    raw = raw_quotes(spark, tables_dir).where(F.col("sector").isNotNull())
    distinct = raw.select(F.col("sector").alias("raw_sector")).distinct()
    return distinct.withColumn("sector", cleaning.title_case("raw_sector"))


def add_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC calendar parts of each distinct event-time text that parses."""
    raw = raw_quotes(spark, tables_dir)
    texts = raw.select(F.col("timestamp").alias("timestamp_text")).distinct()
    parsed = texts.withColumn("timestamp", cleaning.parse_event_time("timestamp_text"))
    return cleaning.add_calendar(parsed.where(F.col("timestamp").isNotNull())).select(
        "timestamp_text", "timestamp", "date", "year", "month", "week_of_year",
        "day_of_week", "hour",
    )


def select_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed ticks in the 35-column layout."""
    return processed(spark, tables_dir)


def check_quote_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw quotes breaking each record rule, one row per rule."""
    return cleaning.check_quote_contract(raw_quotes(spark, tables_dir))


# ---- indicators -----------------------------------------------------------

def _clean_with_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_quotes(spark, tables_dir)
    return indicators.with_indicators(cleaning.clean_quotes(raw), etl.raw_bucket_seconds(raw))


def compute_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator and risk columns of every clean tick."""
    raw = raw_quotes(spark, tables_dir)
    return indicators.compute_indicators(cleaning.clean_quotes(raw), etl.raw_bucket_seconds(raw))


def _indicator_view(spark, tables_dir, *cols: str) -> DataFrame:
    return _clean_with_indicators(spark, tables_dir).select("ticker", "timestamp", *cols)


def prev_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous tick's close of every clean tick."""
    return _indicator_view(spark, tables_dir, "close", "prev_close")


def price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close minus the previous tick's close."""
    return _indicator_view(spark, tables_dir, "price_change")


def price_change_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage change against the previous tick's close."""
    return _indicator_view(spark, tables_dir, "price_change_pct")


def intraday_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High minus low of each clean tick, in cents."""
    clean = clean_quotes(spark, tables_dir)
    return clean.select("ticker", "timestamp", indicators.intraday_range().alias("intraday_range"))


def intraday_range_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intraday range as a percentage of the open."""
    clean = clean_quotes(spark, tables_dir).withColumn(
        "intraday_range", indicators.intraday_range()
    )
    return clean.select(
        "ticker", "timestamp", indicators.intraday_range_pct().alias("intraday_range_pct")
    )


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 7-, 14- and 30-tick mean closes."""
    return _indicator_view(spark, tables_dir, "ma_7", "ma_14", "ma_30")


def vol_ma_7(spark: SparkSession, tables_dir: str) -> DataFrame:
    """7-tick mean volume."""
    return _indicator_view(spark, tables_dir, "vol_ma_7")


def volatility_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """7-tick sample standard deviation of the close."""
    return _indicator_view(spark, tables_dir, "volatility_7d")


def above_ma_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each close is above its 7- and 30-tick means."""
    return _indicator_view(spark, tables_dir, "above_ma_7", "above_ma_30")


def volume_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each volume exceeds twice its 7-tick mean."""
    return _indicator_view(spark, tables_dir, "volume_spike")


def value_at_risk_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-tick value at risk: close x 7-tick volatility x 1.645."""
    return _indicator_view(spark, tables_dir, "value_at_risk_1d")


def risk_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk tier of each tick from its 7-tick volatility."""
    return _indicator_view(spark, tables_dir, "volatility_7d", "risk_tier")


# ---- ETL and lake ---------------------------------------------------------

def process_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ETL into a fresh processed table and read the table back."""
    out = fresh_location(spark, "processed")
    etl.process_quotes(raw_quotes(spark, tables_dir), out)
    return lake.read_processed(spark, out)


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts observed while one ETL run writes its table."""
    out = fresh_location(spark, "processed")
    counts = etl.process_quotes(raw_quotes(spark, tables_dir), out)
    return etl.stage_counts_frame(spark, counts)


def write_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (year, month, ticker) folder of a freshly written table."""
    out = fresh_location(spark, "processed")
    lake.write_processed(processed(spark, tables_dir), out)
    return lake.partition_counts(spark, out)


def scan_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One month of a freshly written table, read with partition pruning."""
    out = fresh_location(spark, "processed")
    lake.write_processed(processed(spark, tables_dir), out)
    return lake.scan_processed(spark, out, REPORT_YEAR, REPORT_MONTH)


def register_quote_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog table declared over a freshly written location."""
    out = fresh_location(spark, "processed")
    lake.write_processed(processed(spark, tables_dir), out)
    return lake.register_table(spark, out)


def recover_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the table over the months before January 2026, then write the
    later months and recover their folders."""
    out = fresh_location(spark, "processed")
    raw = raw_quotes(spark, tables_dir)
    width = etl.raw_bucket_seconds(raw)
    early = F.col("year") < REPORT_YEAR
    # Indicators only look back, so the early ticks need no later one.
    first = cleaning.clean_quotes(raw).where(early)
    lake.write_processed(etl.select_processed(indicators.with_indicators(first, width)), out)
    lake.register_table(spark, out)
    lake.write_processed(etl.processed_ticks(raw, width).where(~early), out)
    lake.recover_partitions(spark)
    lake.recover_partitions(spark)
    return lake.processed_table(spark)


def create_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytics namespace, created if absent."""
    lake.create_database(spark)
    return spark.sql("SHOW DATABASES").where(F.col("namespace") == lake.DEFAULT_DATABASE)


def export_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2026 portfolio risk report written as CSV and read back."""
    report = reports.portfolio_risk(processed(spark, tables_dir), REPORT_YEAR)
    out = fresh_location(spark, "results")
    lake.export_report(report, out, "csv")
    return lake.read_export(spark, out, report.schema, "csv")


# ---- reports --------------------------------------------------------------

def latest_price_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grouped latest-price report for January 2026."""
    return reports.latest_price_groups(processed(spark, tables_dir), REPORT_YEAR, REPORT_MONTH)


def latest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest tick per ticker in January 2026."""
    return reports.latest_price(processed(spark, tables_dir), REPORT_YEAR, REPORT_MONTH)


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest absolute moves of 2026-01-15."""
    return reports.top_movers(processed(spark, tables_dir), REPORT_DAY)


def sector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sector summary for 2026."""
    return reports.sector_summary(processed(spark, tables_dir), REPORT_YEAR)


def sector_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sector summary for 2026 with estimated distinct tickers."""
    return reports.sector_summary_approx(processed(spark, tables_dir), REPORT_YEAR)


def portfolio_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk per ticker, sector and tier for 2026."""
    return reports.portfolio_risk(processed(spark, tables_dir), REPORT_YEAR)


def high_risk_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ELEVATED and HIGH ticks of 2026, most volatile first."""
    return reports.high_risk_alerts(processed(spark, tables_dir), REPORT_YEAR)


def trend_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BULLISH / BEARISH / NEUTRAL label of every 2026 tick."""
    return reports.trend_signals(processed(spark, tables_dir), REPORT_YEAR)


def golden_cross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2026 ticks where the 7-tick mean rises above the 30-tick mean."""
    raw = raw_quotes(spark, tables_dir)
    width = etl.raw_bucket_seconds(raw)
    return reports.golden_cross(etl.processed_ticks(raw, width), REPORT_YEAR, width)


def top_volume_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty largest 2026 volume spikes."""
    return reports.top_volume_spikes(processed(spark, tables_dir), REPORT_YEAR)


def partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct tickers per year and month."""
    return reports.partition_stats(processed(spark, tables_dir))


def partition_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct tickers per year and month."""
    return reports.partition_stats_approx(processed(spark, tables_dir))


def weekly_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-tick weekly report for 2026."""
    return reports.weekly_ticks(processed(spark, tables_dir), REPORT_YEAR)


def weekly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and ISO week of 2026: range, open, close, volume, return."""
    return reports.weekly_returns(processed(spark, tables_dir), REPORT_YEAR)


def week_open_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 2026 tick with its ticker-week's first and last close."""
    return reports.week_open_close(processed(spark, tables_dir), REPORT_YEAR)


# ---- quote assembly --------------------------------------------------------

QUOTE_AS_OF = "2026-01-15T20:00:00+00:00"


def _quote_tables(spark: SparkSession, tables_dir: str):
    ensure_utc(spark)
    return (read_table(spark, tables_dir, "bars"), read_table(spark, tables_dir, "profiles"),
            read_table(spark, tables_dir, "watchlist"))


def filter_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of watched tickers."""
    bars, _, watchlist = _quote_tables(spark, tables_dir)
    return quotes.filter_watchlist(bars, watchlist).select(*quotes.BAR_COLUMNS)


def latest_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent bar of each ticker."""
    bars, _, _ = _quote_tables(spark, tables_dir)
    return quotes.latest_bar(bars)


def enrich_with_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar with its profile fields (defaults when missing)."""
    bars, profiles, _ = _quote_tables(spark, tables_dir)
    return quotes.enrich_with_profile(bars, profiles).select(
        *quotes.BAR_COLUMNS, *quotes.PROFILE_DEFAULTS.keys())


def missing_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched tickers without any bar."""
    bars, _, watchlist = _quote_tables(spark, tables_dir)
    return quotes.missing_tickers(watchlist, bars)


def build_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar as a quote record fetched at the report time."""
    bars, _, _ = _quote_tables(spark, tables_dir)
    return quotes.build_quotes(bars, QUOTE_AS_OF).select(
        "ticker", "timestamp", "open", "high", "low", "close", "volume", "source",
        "pipeline_version")


def above_50ma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each ticker's latest close is above its 50-day average."""
    bars, profiles, _ = _quote_tables(spark, tables_dir)
    latest = quotes.latest_with_profile(bars, profiles)
    return latest.select("ticker", "close", "moving_avg_50",
                         quotes.above_50ma().alias("above_50ma"))


def position_in_52w_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each ticker's latest close sits in its 52-week range."""
    bars, profiles, _ = _quote_tables(spark, tables_dir)
    latest = quotes.latest_with_profile(bars, profiles)
    return latest.select("ticker", "close", "fifty_two_week_low", "fifty_two_week_high",
                         quotes.position_in_52w_range().alias("position_in_52w_range"))


def assemble_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quote per watched ticker as of 2026-01-15 20:00 UTC."""
    bars, profiles, watchlist = _quote_tables(spark, tables_dir)
    return quotes.assemble_quotes(bars, profiles, watchlist, QUOTE_AS_OF)


def snapshot_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quote per watched ticker and minute with bars."""
    bars, profiles, watchlist = _quote_tables(spark, tables_dir)
    return quotes.snapshot_quotes(bars, profiles, watchlist)


# ---- monitoring -----------------------------------------------------------

def delivery_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent and failed records per publishing batch with running totals."""
    ensure_utc(spark)
    return monitoring.delivery_stats(read_table(spark, tables_dir, "delivery_outcomes"))


def threshold_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throttling and failed-task alarm firings."""
    ensure_utc(spark)
    return monitoring.threshold_alarms(read_table(spark, tables_dir, "service_metrics"))


# ---- raw zone and messages ------------------------------------------------

def split_concatenated_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete JSON object of each landed file body."""
    files = read_table(spark, tables_dir, "landed_files")
    return raw_zone.split_concatenated_json(files.select("file_id", "body"))


def read_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records typed with the raw schema and their folder values."""
    ensure_utc(spark)
    files = read_table(spark, tables_dir, "landed_files")
    return raw_zone.read_landed_files(files).drop("landed_at")


def process_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed ticks from raw-zone files; unreadable fragments go to a
    quarantine folder and the ticks to a fresh processed table."""
    ensure_utc(spark)
    files = read_table(spark, tables_dir, "landed_files")
    quarantine = fresh_location(spark, "quarantine")
    raw_zone.leftover_fragments(files).select("file_id", "fragment").write.mode(
        "overwrite").parquet(quarantine)
    records = raw_zone.read_landed_files(files)
    out = fresh_location(spark, "processed")
    etl.process_quotes(records, out)
    return lake.read_processed(spark, out)


def process_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Processed ticks from a folder of landed raw-zone files; text that is not a
    complete record goes to a quarantine folder with its file's path."""
    ensure_utc(spark)
    files = raw_zone.read_raw_files(spark, folder)
    raw_zone.leftover_fragments(files).select("path", "fragment").write.parquet(fresh_location(spark, "quarantine"))
    out = fresh_location(spark, "processed")
    etl.process_quotes(raw_zone.parse_raw_files(files), out)
    return lake.read_processed(spark, out)


def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad messages, written to an errors folder and read back."""
    msgs = read_table(spark, tables_dir, "quote_messages")
    _, bad = messages.quarantine_records(msgs)
    errors = fresh_location(spark, "errors")
    bad.write.mode("overwrite").parquet(errors)
    return spark.read.parquet(errors)


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw quote as a keyed UTF-8 JSON message."""
    return messages.encode_messages(raw_quotes(spark, tables_dir))


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of messages written to a fresh folder target."""
    msgs = messages.encode_messages(raw_quotes(spark, tables_dir))
    target = fresh_location(spark, "messages")
    sent = messages.publish_messages(msgs, target)
    return spark.createDataFrame([(sent,)], "sent bigint")


def write_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per arrival-hour folder of a freshly landed raw zone."""
    out = fresh_location(spark, "raw")
    raw_zone.write_raw_zone(raw_quotes(spark, tables_dir), out)
    return raw_zone.raw_zone_folder_counts(spark, out)


def ticker_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks of 2026 more than a day after their ticker's previous tick."""
    raw = raw_quotes(spark, tables_dir)
    width = etl.raw_bucket_seconds(raw)
    return reports.ticker_gaps(etl.processed_ticks(raw, width), REPORT_YEAR, 86_400, width)


# ---- daily bars and landed quotes ------------------------------------------

def daily_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars per ticker with indicators over days."""
    return daily.daily_indicators(clean_quotes(spark, tables_dir))


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rising and falling tickers, volume and mean change per date and sector."""
    return daily.market_breadth(clean_quotes(spark, tables_dir))


def var_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each ticker's next-day loss exceeded its value at risk."""
    return daily.var_backtest(clean_quotes(spark, tables_dir))


def rejected_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes that cleaning drops, written to a quarantine folder and read back."""
    rejected = cleaning.rejected_quotes(raw_quotes(spark, tables_dir))
    out = fresh_location(spark, "rejected")
    rejected.write.parquet(out)
    return spark.read.schema(rejected.schema).parquet(out)


def publish_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent and failed quotes of each one-minute publishing batch."""
    target, outcomes = fresh_location(spark, "messages"), fresh_location(spark, "outcomes")
    return messages.publish_batches(raw_quotes(spark, tables_dir), target, outcomes)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late ticks per landing hour, their delay, and the ticks recomputed for them."""
    return lateness.late_arrivals(raw_quotes(spark, tables_dir))


def signal_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: the result of following the trend signals against holding it."""
    return daily.signal_backtest(clean_quotes(spark, tables_dir))


def portfolio_var(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-day value at risk of the watched tickers held together, per date."""
    return daily.portfolio_var(clean_quotes(spark, tables_dir), read_table(spark, tables_dir, "watchlist"))


def audit_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed ticks that no vendor bar supports or that repeat a stale bar, per ticker and date."""
    raw = raw_quotes(spark, tables_dir)
    bars = read_table(spark, tables_dir, "bars")
    return audit.audit_quotes(cleaning.clean_quotes(raw), bars, etl.raw_bucket_seconds(raw))


def refresh_weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published version of each ticker's week, from one refresh per month of landing."""
    raw = raw_quotes(spark, tables_dir)
    folder = fresh_location(spark, "weekly-report")
    month = F.date_format("landed_at", "yyyy-MM")
    months = [row[0] for row in raw.select(month).distinct().collect()]
    for name in sorted(months) or ["none"]:
        weekly.refresh_weekly_report(raw.where(month == name), folder, name)
    return weekly.read_weekly_report(spark, folder)
