import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tickerlake.schemas import LANDED_QUOTE_SCHEMA


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tickerlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickerlake-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


BASE_TS = dt.datetime(2026, 1, 5, 14, 30, tzinfo=dt.timezone.utc)


def quote(**kw):
    """A raw quote row (as landed) with sensible defaults; keyword overrides."""
    row = {
        "ticker": "AAPL",
        "timestamp": "2026-01-05T14:30:00+00:00",
        "open": 100.0, "high": 101.0, "low": 99.0, "close": 100.0,
        "volume": 100, "market_cap": 3_000_000_000_000, "pe_ratio": 28.5,
        "sector": "Technology", "industry": "Consumer Electronics",
        "fifty_two_week_high": 220.0, "fifty_two_week_low": 164.0,
        "moving_avg_50": 188.0, "moving_avg_200": 182.0,
        "source": "market_feed", "pipeline_version": "1.0.0",
        "above_50ma": None, "position_in_52w_range": None,
        "landed_at": dt.datetime(2026, 1, 5, 15, 0, tzinfo=dt.timezone.utc),
    }
    row.update(kw)
    return tuple(row[f.name] for f in LANDED_QUOTE_SCHEMA.fields)


def series(closes, volumes=None, ticker="AAPL", start=BASE_TS, step_minutes=1, **kw):
    """One tick a minute for a ticker."""
    volumes = volumes or [100] * len(closes)
    rows = []
    for i, (c, v) in enumerate(zip(closes, volumes)):
        ts = start + dt.timedelta(minutes=step_minutes * i)
        c = float(c)
        rows.append(quote(ticker=ticker, timestamp=ts.isoformat(), open=c, high=c, low=c,
                          close=c, volume=v, **kw))
    return rows


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, LANDED_QUOTE_SCHEMA)
