"""The stored weekly report: restatements, repeated batches and untouched weeks."""

import datetime as dt
import random

import duckdb
from tests.conftest import BASE_TS, quote, raw_frame

from tickerlake.plans import weekly


def _made_up_quotes(seed, n=400):
    """Made-up quotes of few ticks, so that many are landed again with other values."""
    draw = random.Random(seed)
    rows = []
    for _ in range(n):
        ts = BASE_TS + dt.timedelta(hours=6 * draw.randrange(60))
        landed = ts + dt.timedelta(minutes=20 * draw.randrange(1, 1200))
        price = float(draw.randrange(90, 110))
        rows.append(quote(ticker=draw.choice(["AAPL", " aapl", "MSFT"]), timestamp=ts.isoformat(), close=price,
                          volume=draw.randrange(4), landed_at=landed))
    return rows


def _report(spark, folder):
    return weekly.read_weekly_report(spark, folder).toPandas()


def test_a_late_quote_replaces_only_its_own_week(spark, scratch):
    def files(week):
        found = spark.read.parquet(f"{scratch}/report").where(f"week_of_year = {week}")
        return {row[0] for row in found.select("_metadata.file_path").distinct().collect()}

    week = dt.timedelta(days=7)
    on_time = [quote(timestamp=(BASE_TS + i * week).isoformat(), landed_at=BASE_TS + i * week) for i in range(2)]
    weekly.refresh_weekly_report(raw_frame(spark, on_time), scratch, "first")
    before = files(2), files(3)
    late = quote(timestamp=(BASE_TS + dt.timedelta(hours=1)).isoformat(), close=90.0, landed_at=BASE_TS + 2 * week)
    weekly.refresh_weekly_report(raw_frame(spark, [late]), scratch, "late")
    assert files(2) != before[0] and files(3) == before[1]
    first = _report(spark, scratch).query("week_of_year == 2").sort_values("version")
    assert first.week_close.tolist() == [100.0, 90.0] and first.after_week_end.tolist() == [False, True]
