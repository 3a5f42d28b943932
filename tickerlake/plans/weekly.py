"""The weekly report as a stored table, refreshed as quotes land.

Late quotes change weeks that are already published, so the table holds every
version of a ticker's week with the hour it was published.  A refresh may cover many
hours of landed quotes: it publishes what a run at every full hour would have.

A week is derived from its quotes in a few passes, however many hours it was
restated in.  What a tick contributes from the hour on in which it gets its final values is
added up once, in running totals over the hours.  Only values that a later copy of the tick
replaced are set against each hour in which they counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.operators.cleaning import checked_quotes

WEEK = ["ticker", "week_year", "week_of_year"]
TICK_SCHEMA = (
    "ticker string, timestamp timestamp, run timestamp, best struct<volume: bigint, close: double>,"
    " batch string, week_year int, week_of_year int"
)
REPORT_SCHEMA = (
    "ticker string, week_year int, week_of_year int, version int, published_at timestamp, after_week_end boolean,"
    " week_low double, week_high double, week_open double, week_close double, total_volume bigint,"
    " weekly_return_pct double"
)


def landed_ticks(raw: DataFrame) -> DataFrame:
    """The best copy of each tick among the quotes that the same hourly run sees first.

    A run at a full hour sees what landed before it.  Of copies, the highest volume and
    then the highest close count, as in cleaning.
    """
    run = F.date_trunc("hour", "landed_at") + F.expr("INTERVAL 1 HOUR")
    return (
        checked_quotes(raw)
        .groupBy("ticker", "timestamp", run.alias("run"))
        .agg(F.max(F.struct("volume", "close")).alias("best"))
        .withColumns(
            {
                "week_year": F.extract(F.lit("YEAROFWEEK"), F.col("timestamp")).cast("int"),
                "week_of_year": F.weekofyear("timestamp"),
            }
        )
    )


def _range() -> list[Column]:
    """The prices of a week's report from rows of ``timestamp`` and ``close``."""
    point = F.struct("timestamp", "close")
    return [
        F.min("close").alias("low"), F.max("close").alias("high"),
        F.min(point).alias("first"), F.max(point).alias("last"),
    ]


def weekly_versions(ticks: DataFrame) -> DataFrame:
    """Every version of each ticker's week, from all its landed ticks."""
    copies = Window.partitionBy(*WEEK, "timestamp").orderBy("run")
    changes = (
        ticks.withColumn("known", F.max("best").over(copies))
        .withColumn("replaced", F.lag("known").over(copies))
        .where(~F.col("known").eqNullSafe(F.col("replaced")))
        .select(
            *WEEK, "timestamp", "run", F.col("known.close").alias("close"),
            (F.col("known.volume") - F.coalesce("replaced.volume", F.lit(0))).alias("volume"),
            F.lead("run").over(copies).alias("until"),
        )
    )
    # Values by the hours from and until which they count; those that still do have no end.
    spans = changes.groupBy(*WEEK, "run", "until").agg(*_range(), F.sum("volume").alias("volume"))
    lasting = [F.when(F.col("until").isNull(), F.col(c)) for c in ("low", "high", "first", "last")]
    runs = spans.groupBy(*WEEK, "run").agg(
        *[f(c).alias(n) for f, c, n in zip((F.min, F.max, F.min, F.max), lasting, ("low", "high", "first", "last"))],
        F.sum("volume").alias("volume"),
    )
    ended = spans.where(F.col("until").isNotNull()).withColumnRenamed("run", "since")
    while_known = (
        runs.select(*WEEK, "run")
        .join(ended, WEEK)
        .where((F.col("since") <= F.col("run")) & (F.col("run") < F.col("until")))
        .groupBy(*WEEK, "run")
        .agg(F.min("low").alias("low_"), F.max("high").alias("high_"), F.min("first").alias("first_"), F.max("last").alias("last_"))
    )
    by_run = Window.partitionBy(*WEEK).orderBy("run")
    report = runs.join(while_known, [*WEEK, "run"], "left").select(
        *WEEK,
        "run",
        F.struct(
            F.least(F.min("low").over(by_run), "low_").alias("week_low"),
            F.greatest(F.max("high").over(by_run), "high_").alias("week_high"),
            F.least(F.min("first").over(by_run), "first_")["close"].alias("week_open"),
            F.greatest(F.max("last").over(by_run), "last_")["close"].alias("week_close"),
            F.sum("volume").over(by_run).alias("total_volume"),
        ).alias("values"),
        F.greatest(F.max("last").over(by_run), "last_")["timestamp"].alias("last_tick"),
    )
    week_end = F.date_trunc("week", "last_tick") + F.expr("INTERVAL 7 DAYS")
    return (
        report.withColumn("published", F.lag("values").over(by_run))
        .where(~F.col("values").eqNullSafe(F.col("published")))
        .select(
            *WEEK,
            F.row_number().over(by_run).alias("version"),
            F.col("run").alias("published_at"),
            (F.col("run") > week_end).alias("after_week_end"),
            "values.*",
            ((F.col("values.week_close") / F.col("values.week_open") - 1) * 100).alias("weekly_return_pct"),
        )
    )


def refresh_weekly_report(new_quotes: DataFrame, folder: str, batch: str) -> None:
    """Bring the report in ``folder`` up to date with newly landed raw quotes.

    The quotes' ticks are stored under the name of the ``batch``; then the weeks they
    touch are derived again and replaced, all others stay as they are.  After a stop, run
    the same batch again: it replaces what it stored.  A batch without new quotes changes
    nothing.
    """
    spark = new_quotes.sparkSession
    stored = f"{folder}/ticks"
    landed_ticks(new_quotes).write.mode("overwrite").partitionBy(*WEEK[1:]).parquet(f"{stored}/batch={batch}")
    ticks = spark.read.schema(TICK_SCHEMA).parquet(stored)
    week = F.col("week_year") * 100 + F.col("week_of_year")
    touched = [row[0] for row in ticks.where(F.col("batch") == batch).select(week).distinct().collect()]
    (
        weekly_versions(ticks.where(week.isin(touched)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*WEEK[1:])
        .parquet(f"{folder}/report")
    )


def read_weekly_report(spark: SparkSession, folder: str) -> DataFrame:
    """All published versions; the highest of each ticker's week is the current one."""
    columns = [field.split()[0] for field in REPORT_SCHEMA.split(", ")]
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{folder}/report").select(*columns)
