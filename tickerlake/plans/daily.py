"""Daily bars per ticker and the reports that need whole days.

The indicators of processed ticks count ticks, so their "7-day" names cover hours
or weeks.  Here the same formulas run over one bar per ticker and UTC date.  Ticks
are combined into bars before anything is ordered, so a window holds at most one
row per calendar day of a ticker, however many ticks it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import normalize_ticker_col
from tickerlake.functions.rounding import grouped_mean_half_up
from tickerlake.operators.indicators import INDICATOR_COLUMNS, VAR_Z, derived_columns, window_columns
from tickerlake.operators.joins import join_small

BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume", "ticks"]


def daily_bars(clean: DataFrame) -> DataFrame:
    """One bar per ticker and date with ticks: first open, last close, highest high
    and lowest low (null and NaN ignored), total volume, number of ticks, and the
    sector of the last tick."""

    def known(column: str):
        return F.when(~F.isnan(column), F.col(column))

    return clean.groupBy("ticker", "date").agg(
        F.min_by("open", "timestamp").alias("open"),
        F.max(known("high")).alias("high"),
        F.min(known("low")).alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
        F.max_by("sector", "timestamp").alias("sector"),
    )


def _with_indicators(clean: DataFrame) -> DataFrame:
    bars = daily_bars(clean).withColumn("timestamp", F.col("date").cast("timestamp"))
    return derived_columns(bars.withColumns(window_columns(["ticker"])))


def daily_indicators(clean: DataFrame) -> DataFrame:
    """Daily bars with every indicator, each frame counting days with ticks."""
    return _with_indicators(clean).select(*BAR_COLUMNS, *INDICATOR_COLUMNS)


def market_breadth(clean: DataFrame) -> DataFrame:
    """Per date and sector: tickers that rose, fell or stood still against their
    previous day, total volume and the mean change, each ticker weighing the same.
    A ticker's first day counts as a stock but not as a move."""
    change = F.col("price_change")
    return (
        _with_indicators(clean)
        .groupBy("date", "sector")
        .agg(
            F.count(F.lit(1)).alias("num_stocks"),
            F.count_if(change > 0).alias("advancers"),
            F.count_if(change < 0).alias("decliners"),
            F.count_if(change == 0).alias("unchanged"),
            F.sum("volume").alias("total_volume"),
            grouped_mean_half_up("price_change_pct", 4).alias("avg_change_pct"),
        )
    )


def var_backtest(clean: DataFrame, promised_pct: int = 5) -> DataFrame:
    """Per ticker: how often the loss to the next day with ticks exceeded the value
    at risk, against the promised share, and the loss that the rest stayed within.

    ``loss_95`` is an observed loss: the smallest that at least 100 - ``promised_pct``
    percent of the ticker's losses do not exceed.
    """
    next_close = F.lead("close").over(Window.partitionBy("ticker").orderBy("date"))
    days = daily_indicators(clean).withColumn("loss", F.round(F.col("close") - next_close, 2))
    forecasts = days.where(F.col("value_at_risk_1d").isNotNull() & F.col("loss").isNotNull())
    by_ticker = forecasts.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count_if(F.col("loss") > F.col("value_at_risk_1d")).alias("exceptions"),
        F.avg("value_at_risk_1d").alias("avg_var_1d"),
        F.sort_array(F.collect_list("loss")).alias("losses"),
    )
    # Whole-number arithmetic, so that 95% of 20 losses are 19.
    place = F.ceil(F.col("forecasts") * (100 - promised_pct) / 100).cast("int")
    return by_ticker.select(
        "ticker",
        "forecasts",
        "exceptions",
        (F.col("exceptions") / F.col("forecasts") * 100).alias("exception_pct"),
        "avg_var_1d",
        F.element_at("losses", place).alias("loss_95"),
        (F.col("exceptions") * 100 <= F.col("forecasts") * promised_pct).alias("within_95"),
    )


def signal_backtest(clean: DataFrame) -> DataFrame:
    """Per ticker: what one unit of money becomes when the trend signals are followed
    day by day, against holding the ticker throughout.

    A BULLISH day buys at its close, a BEARISH one sells, a NEUTRAL one changes nothing.
    A trade is an unbroken run of held periods, each leading from one day with ticks to
    the next; tickers with a single day have no period and no row.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    flags = F.col("above_ma_7") + F.col("above_ma_30")
    position = F.last_value(F.when(flags == 2, True).when(flags == 0, False), ignoreNulls=True)
    held = F.coalesce(position.over(by_date), F.lit(False))
    periods = (
        daily_indicators(clean)
        .select("ticker", "date", "close", held.alias("held"), F.lead("close").over(by_date).alias("next_close"))
        .where(F.col("next_close").isNotNull())
        # A held run shares the number of periods not held before it.
        .withColumn("run", F.count_if(~F.col("held")).over(by_date))
    )
    runs = periods.groupBy("ticker", "held", "run").agg(
        F.count(F.lit(1)).alias("periods"),
        F.min("date").alias("date"),
        F.min_by("close", "date").alias("bought"),
        F.max_by("next_close", "date").alias("sold"),
    )
    return runs.groupBy("ticker").agg(
        F.sum("periods").alias("periods"),
        F.coalesce(F.sum(F.when(F.col("held"), F.col("periods"))), F.lit(0)).alias("periods_held"),
        F.count_if("held").alias("trades"),
        F.count_if(F.col("held") & (F.col("sold") > F.col("bought"))).alias("winning_trades"),
        F.product(F.when(F.col("held"), F.col("sold") / F.col("bought")).otherwise(1.0)).alias("signal_growth"),
        (F.max_by("sold", "date") / F.min_by("bought", "date")).alias("hold_growth"),
    )


def portfolio_var(clean: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per date: return and one-day value at risk, in percent, of a portfolio with the same
    amount in every watched ticker, beside the mean value at risk of its tickers alone.

    The difference between the two is what holding the tickers together saves.  A ticker
    joins on its second day with ticks.  Volatilities are over the last 7 returns.
    """
    watched = watchlist.select(normalize_ticker_col("ticker").alias("ticker")).distinct()
    bars = daily_bars(join_small(clean, watched, "ticker", "left_semi"))
    by_date = Window.partitionBy("ticker").orderBy("date")
    returns = bars.select(
        "ticker", "date", ((F.col("close") / F.lag("close").over(by_date) - 1) * 100).alias("return_pct")
    ).where(F.col("return_pct").isNotNull())
    singles = returns.withColumn("single_var", F.stddev("return_pct").over(by_date.rowsBetween(-6, 0)) * VAR_Z)
    portfolio = singles.groupBy("date").agg(
        F.count(F.lit(1)).alias("num_stocks"),
        F.avg("return_pct").alias("return_pct"),
        F.avg("single_var").alias("avg_single_var_1d"),
    )
    # One row per date is left, so they fit one window.
    last_week = Window.partitionBy(F.lit(0)).orderBy("date").rowsBetween(-6, 0)
    return portfolio.withColumn("volatility_7d", F.stddev("return_pct").over(last_week)).select(
        "date",
        "num_stocks",
        "return_pct",
        "volatility_7d",
        (F.col("volatility_7d") * VAR_Z).alias("value_at_risk_1d"),
        "avg_single_var_1d",
    )
