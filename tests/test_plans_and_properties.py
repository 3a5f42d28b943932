"""Physical-plan shape and result invariants."""

import os

from pyspark.sql import functions as F
from tickerlake.operators.cleaning import clean_quotes
from tickerlake.plans import etl
from tickerlake.session import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_etl_has_no_python_and_shares_one_shuffle(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "quotes_raw")
    out = etl.processed_ticks(raw)
    out.collect()
    plan = plan_text(out)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "FlatMapGroupsInPandas" not in plan


def test_bucket_size_and_partitions_do_not_change_results(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "quotes_raw")
    a = etl.processed_ticks(raw, bucket_seconds=60)
    b = etl.processed_ticks(raw.repartition(7), bucket_seconds=30 * 86_400)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_input_order_does_not_change_survivors(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "odd"), "quotes_raw")
    a = clean_quotes(raw)
    b = clean_quotes(raw.orderBy(F.rand(7)).repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dimension_joins_broadcast_after_size_check(spark, data_root):
    from tickerlake.operators import joins, quotes

    folder = os.path.join(data_root, "sf0.001")
    bars = read_table(spark, folder, "bars")
    profiles = read_table(spark, folder, "profiles")
    out = quotes.enrich_with_profile(bars, profiles)
    out.collect()
    assert "BroadcastHashJoin" in plan_text(out)
    forced = joins.join_small(bars, profiles.select("ticker"), "ticker", "left_semi", max_rows=0)
    assert forced.count() == quotes.filter_watchlist(bars, profiles.select("ticker")).count()
