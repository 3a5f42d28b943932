"""Record layouts: the raw quote, the processed tick and the keyed message."""

from __future__ import annotations

from pyspark.sql import types as T

# The quote record as the producer builds it: 17 fields always present and two
# optional indicator fields.
RAW_QUOTE_FIELDS: list[tuple[str, T.DataType]] = [
    ("ticker", T.StringType()),
    ("timestamp", T.StringType()),
    ("open", T.DoubleType()),
    ("high", T.DoubleType()),
    ("low", T.DoubleType()),
    ("close", T.DoubleType()),
    ("volume", T.LongType()),
    ("market_cap", T.LongType()),
    ("pe_ratio", T.DoubleType()),
    ("sector", T.StringType()),
    ("industry", T.StringType()),
    ("fifty_two_week_high", T.DoubleType()),
    ("fifty_two_week_low", T.DoubleType()),
    ("moving_avg_50", T.DoubleType()),
    ("moving_avg_200", T.DoubleType()),
    ("source", T.StringType()),
    ("pipeline_version", T.StringType()),
    ("above_50ma", T.BooleanType()),
    ("position_in_52w_range", T.DoubleType()),
]

RAW_QUOTE_COLUMNS = [name for name, _ in RAW_QUOTE_FIELDS]

RAW_QUOTE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_QUOTE_FIELDS])

# A landed raw quote: the record plus its arrival time in the raw zone.
LANDED_QUOTE_SCHEMA = T.StructType(
    RAW_QUOTE_SCHEMA.fields + [T.StructField("landed_at", T.TimestampType(), True)]
)

# Columns of a cleaned tick, in order (clean_quotes).
CLEAN_TICK_COLUMNS = [
    "ticker", "timestamp", "open", "high", "low", "close", "volume", "market_cap",
    "pe_ratio", "sector", "industry", "fifty_two_week_high", "fifty_two_week_low",
    "moving_avg_50", "moving_avg_200", "source", "pipeline_version", "landed_at",
    "date", "year", "month", "week_of_year", "day_of_week", "hour",
]

# The processed tick: the fixed 35-column layout of the processed table.
PROCESSED_FIELDS: list[tuple[str, T.DataType]] = [
    ("ticker", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("date", T.DateType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("week_of_year", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("hour", T.IntegerType()),
    ("open", T.DoubleType()),
    ("high", T.DoubleType()),
    ("low", T.DoubleType()),
    ("close", T.DoubleType()),
    ("volume", T.LongType()),
    ("price_change", T.DoubleType()),
    ("price_change_pct", T.DoubleType()),
    ("intraday_range", T.DoubleType()),
    ("intraday_range_pct", T.DoubleType()),
    ("ma_7", T.DoubleType()),
    ("ma_14", T.DoubleType()),
    ("ma_30", T.DoubleType()),
    ("vol_ma_7", T.DoubleType()),
    ("volatility_7d", T.DoubleType()),
    ("above_ma_7", T.IntegerType()),
    ("above_ma_30", T.IntegerType()),
    ("volume_spike", T.IntegerType()),
    ("value_at_risk_1d", T.DoubleType()),
    ("risk_tier", T.StringType()),
    ("market_cap", T.LongType()),
    ("pe_ratio", T.DoubleType()),
    ("sector", T.StringType()),
    ("industry", T.StringType()),
    ("fifty_two_week_high", T.DoubleType()),
    ("fifty_two_week_low", T.DoubleType()),
    ("source", T.StringType()),
    ("pipeline_version", T.StringType()),
]

PROCESSED_COLUMNS = [name for name, _ in PROCESSED_FIELDS]

PROCESSED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PROCESSED_FIELDS])

# The processed table is foldered by these columns.
PROCESSED_PARTITION_COLUMNS = ["year", "month", "ticker"]

# The keyed quote stream as stored: one JSON record per message.
QUOTE_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq_no", T.LongType(), True),
        T.StructField("partition_key", T.StringType(), True),
        T.StructField("arrival_ts", T.TimestampType(), True),
        T.StructField("data", T.BinaryType(), True),
    ]
)

# Lineage stamps the producer writes on every quote.
QUOTE_SOURCE = "market_feed"
PIPELINE_VERSION = "1.0.0"
