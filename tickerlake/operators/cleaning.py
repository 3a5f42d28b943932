"""Cleaning of landed raw quotes into one tick per ticker and instant.

The order matters: text is typed and normalised first (so ``" aapl"`` at
09:00-05:00 and ``"AAPL"`` at 14:00Z are recognised as the same tick), then
incomplete and non-positive rows are dropped, then duplicates collapse to one
fixed survivor.  Casts never raise: a bad value becomes null and the row is
dropped by the completeness check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import normalize_ticker_col, parse_event_time, title_case
from tickerlake.schemas import CLEAN_TICK_COLUMNS, RAW_QUOTE_COLUMNS

# Raw fields that identify a tick; every other raw field is carried along.
KEY_COLUMNS = ["ticker", "timestamp"]

# Raw fields that cleaning keeps.
KEPT_COLUMNS = [c for c in RAW_QUOTE_COLUMNS if c not in ("above_50ma", "position_in_52w_range")] + ["landed_at"]

DOUBLE_FIELDS = ["open", "high", "low", "close"]
LONG_FIELDS = ["volume", "market_cap"]


def cast_types(df: DataFrame) -> DataFrame:
    """Type the raw fields: parse ``timestamp`` to a UTC instant, make prices
    doubles and ``volume``/``market_cap`` longs.  No row is dropped and no
    value raises; what cannot be typed becomes null (NaN stays NaN)."""
    cols = {"timestamp": parse_event_time("timestamp")}
    cols.update({c: F.col(c).try_cast("double") for c in DOUBLE_FIELDS})
    cols.update({c: F.col(c).try_cast("long") for c in LONG_FIELDS})
    return df.withColumns(cols)


def normalize_ticker(df: DataFrame) -> DataFrame:
    """Ticker text trimmed of surrounding spaces, then upper-cased."""
    return df.withColumn("ticker", normalize_ticker_col("ticker"))


def normalize_sector(df: DataFrame) -> DataFrame:
    """Sector title-cased word by word; industry is left as it is."""
    return df.withColumn("sector", title_case("sector"))


def is_complete() -> Column:
    """Ticker, close, timestamp and volume present, and close not NaN."""
    return (
        F.col("ticker").isNotNull()
        & F.col("close").isNotNull()
        & ~F.isnan("close")
        & F.col("timestamp").isNotNull()
        & F.col("volume").isNotNull()
    )


def is_positive() -> Column:
    """Close, open and volume above zero.  A null or NaN open fails (Spark
    orders NaN above every number, so ``NaN > 0`` alone would pass)."""
    return (
        (F.col("close") > 0)
        & ~F.isnan("close")
        & (F.col("open") > 0)
        & ~F.isnan("open")
        & (F.col("volume") > 0)
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows missing ticker, close, timestamp or volume (or a NaN close)."""
    return df.where(F.coalesce(is_complete(), F.lit(False)))


def filter_positive(df: DataFrame) -> DataFrame:
    """Keep rows whose close, open and volume are all above zero."""
    return df.where(F.coalesce(is_positive(), F.lit(False)))


def survivor_order(carried: list[str], values: dict[str, Column] | None = None) -> Column:
    """Sort key choosing the one row kept among duplicates of a tick.

    Ascending order of this struct means: highest volume first (nulls last),
    then highest close (NaN counts as highest, nulls last), then earliest
    ``landed_at``, then the remaining columns in layout order, nulls first.
    ``values`` says where the values stand if not in columns of their names.
    """
    at = values or {c: F.col(c) for c in ["volume", "close", *carried]}
    fields = [
        at["volume"].isNull(),
        F.bitwise_not(at["volume"]),  # descending without overflow
        at["close"].isNull(),
        ~F.isnan(at["close"]),
        -at["close"],
    ]
    if "landed_at" in carried:
        fields.append(at["landed_at"])
    rest = [c for c in carried if c not in ("volume", "close", "landed_at")]
    fields.extend(at[c] for c in rest)
    return F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)])


def dedupe_ticks(df: DataFrame) -> DataFrame:
    """One row per (ticker, timestamp) with a fixed survivor.

    Expects typed, normalised key columns.  The survivor is the least sort key
    in a grouped aggregate, so Spark combines copies map-side
    before the shuffle: a tick delivered millions of times costs one row per
    task, not one task holding every copy.  The sort key holds all values of its row,
    so they are read from it and not sent a second time.
    """
    carried = [c for c in df.columns if c not in KEY_COLUMNS]
    picked = df.groupBy(*KEY_COLUMNS).agg(F.min(survivor_order(carried)).alias("_key"))
    values = {"volume": F.bitwise_not("_key.k1"), "close": -F.col("_key.k4")}
    first = ["landed_at"] if "landed_at" in carried else []
    rest = first + [c for c in carried if c not in ("volume", "close", "landed_at")]
    values |= {c: F.col(f"_key.k{i}") for i, c in enumerate(rest, 5)}
    return picked.select(*KEY_COLUMNS, *[values[c].alias(c) for c in carried])


def add_calendar(df: DataFrame) -> DataFrame:
    """Calendar parts of the UTC event time (session time zone must be UTC).

    ``day_of_week`` runs 1 (Sunday) to 7 (Saturday); ``week_of_year`` is the
    ISO week, paired with the calendar year, so 2025-12-29 is year 2025,
    week 1.
    """
    ts = F.col("timestamp")
    return df.withColumns(
        {
            "date": F.to_date(ts),
            "year": F.year(ts),
            "month": F.month(ts),
            "week_of_year": F.weekofyear(ts),
            "day_of_week": F.dayofweek(ts),
            "hour": F.hour(ts),
        }
    )


def typed_quotes(raw: DataFrame) -> DataFrame:
    """Raw quotes with typed fields and normalised ticker (no row dropped)."""
    return normalize_ticker(cast_types(raw))


def checked_quotes(raw: DataFrame) -> DataFrame:
    """Typed, normalised raw quotes that pass completeness and positivity."""
    return filter_positive(drop_incomplete(typed_quotes(raw)))


def clean_quotes(raw: DataFrame) -> DataFrame:
    """Landed raw quotes to one clean tick per ticker and instant.

    Steps: type and normalise, drop incomplete and non-positive rows,
    deduplicate with the fixed survivor rule, title-case the sector and add
    calendar columns.  Columns follow ``CLEAN_TICK_COLUMNS``.
    """
    checked = checked_quotes(raw).select(*KEPT_COLUMNS)
    return add_calendar(normalize_sector(dedupe_ticks(checked))).select(*CLEAN_TICK_COLUMNS)


def _landed_order() -> Column:
    """The place of a landed row, kept as struct ``raw``, among those of its tick: the survivor
    rule, then its texts as landed and its input partition (``part``)."""
    carried = [c for c in KEPT_COLUMNS if c not in KEY_COLUMNS]
    kinds = dict.fromkeys(DOUBLE_FIELDS, "double") | dict.fromkeys(LONG_FIELDS, "long")
    values = {c: F.col(f"raw.{c}").try_cast(kinds[c]) if c in kinds else F.col(f"raw.{c}") for c in carried}
    return F.struct(
        survivor_order(carried, values).alias("rule"),
        "raw.ticker", "raw.timestamp", "raw.above_50ma", "raw.position_in_52w_range", "part",
    )


def rejected_quotes(raw: DataFrame) -> DataFrame:
    """The landed quotes that ``clean_quotes`` drops, unchanged, with the first
    ``reason`` that applies: missing_field, bad_timestamp, not_positive or duplicate.

    Together with the clean ticks they number the rows of ``raw``.  Only ticks with
    several rows are compared row by row.  Their equal rows are counted per input
    partition before the shuffle, so many copies of one tick neither gather in a task
    nor make an array longer than a partition.
    """
    typed = typed_quotes(raw.select("*", F.struct(*raw.columns).alias("raw")))
    missing = (
        F.col("raw.ticker").isNull() | F.col("raw.timestamp").isNull() | F.col("volume").isNull()
        | F.col("close").isNull() | F.isnan("close")
    )
    reason = (
        F.when(missing, "missing_field")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
        .when(~F.coalesce(is_positive(), F.lit(False)), "not_positive")
    )
    judged = typed.withColumn("reason", reason)
    # Rows are shuffled once as they landed; what orders them is derived from that where it is needed.
    passed = judged.where(F.col("reason").isNull()).select(*KEY_COLUMNS, "raw", F.spark_partition_id().alias("part"))
    kept = (
        passed.select(*KEY_COLUMNS, _landed_order().alias("place"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.min("place").alias("kept"), F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
        .drop("rows")
    )
    repeated = passed.join(kept, KEY_COLUMNS)
    stays = repeated.select("raw", "part", _landed_order().eqNullSafe(F.col("kept")).cast("int").alias("stays"))
    copies = stays.groupBy("raw", "part", "stays").agg(F.count(F.lit(1)).alias("n"))
    surplus = (F.col("n") - F.col("stays")).cast("int")
    duplicates = copies.select("raw", F.explode(F.array_repeat(F.lit("duplicate"), surplus)).alias("reason"))
    rejected = judged.where(F.col("reason").isNotNull()).select("raw", "reason")
    return rejected.unionByName(duplicates).select("raw.*", "reason")


# Record rules checked by ``check_quote_contract``, in report order.
CONTRACT_RULES = [
    "required_fields",
    "prices_positive",
    "high_not_below_low",
    "volume_positive",
    "ticker_upper_case",
    "source_expected",
    "version_present",
    "position_in_range",
]


def check_quote_contract(raw: DataFrame, expected_source: str = "market_feed") -> DataFrame:
    """Count raw quotes breaking each record rule, one row per rule.

    One aggregation pass counts every rule at once; ``unpivot`` turns the
    single row into (rule, violations).
    """
    prices = ["open", "high", "low", "close"]
    required = ["ticker", "timestamp", *prices, "volume"]

    def bad_price(c: str) -> Column:
        return F.col(c).isNotNull() & (F.isnan(c) | (F.col(c) <= 0))

    conditions = {
        "required_fields": _any(F.col(c).isNull() for c in required),
        "prices_positive": _any(bad_price(c) for c in prices),
        "high_not_below_low": F.col("high").isNotNull() & F.col("low").isNotNull()
        & (F.col("high") < F.col("low")),
        "volume_positive": F.col("volume").isNotNull() & (F.col("volume") <= 0),
        "ticker_upper_case": F.col("ticker").isNotNull()
        & (F.col("ticker") != F.upper("ticker")),
        "source_expected": F.col("source").isNull() | (F.col("source") != expected_source),
        "version_present": F.col("pipeline_version").isNull()
        | (F.col("pipeline_version") == ""),
        "position_in_range": F.col("position_in_52w_range").isNotNull()
        & ((F.col("position_in_52w_range") < 0) | (F.col("position_in_52w_range") > 100)),
    }
    counts = raw.agg(
        *[F.count_if(F.coalesce(conditions[r], F.lit(False))).alias(r) for r in CONTRACT_RULES]
    )
    return counts.unpivot([], CONTRACT_RULES, "rule", "violations")


def _any(conds) -> Column:
    out = None
    for c in conds:
        out = c if out is None else (out | c)
    return out
