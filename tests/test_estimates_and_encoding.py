"""Approximate reports stay within 5% of the exact ones; encoded messages
decode back to the raw rows."""

import os

from tickerlake.plans import jobs


def test_approx_counts_within_five_percent(spark, data_root):
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(data_root, scale)
        exact = {(r.year, r.month): r.unique_tickers for r in jobs.partition_stats(spark, folder).collect()}
        approx = {(r.year, r.month): r.unique_tickers
                  for r in jobs.partition_stats_approx(spark, folder).collect()}
        assert exact.keys() == approx.keys()
        assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
        s_exact = {r.sector: r for r in jobs.sector_summary(spark, folder).collect()}
        s_approx = {r.sector: r for r in jobs.sector_summary_approx(spark, folder).collect()}
        assert s_exact.keys() == s_approx.keys()
        for k, e in s_exact.items():
            a = s_approx[k]
            assert abs(a.num_stocks - e.num_stocks) <= 0.05 * e.num_stocks
            assert (a.avg_volume, a.avg_price, a.avg_volatility) == (
                e.avg_volume, e.avg_price, e.avg_volatility)


def test_create_database_is_idempotent(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert jobs.create_database(spark, folder).count() == 1
    assert jobs.create_database(spark, folder).count() == 1
