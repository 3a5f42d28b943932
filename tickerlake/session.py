"""Session settings and shared locations used by the jobs."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Calendar columns (date, hour, weekday, ISO week) and the raw-zone folder
    names are defined in UTC, and Spark derives them in the session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change settings of the session for a block; afterwards they are as before."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def listing_in_few_tasks(spark: SparkSession):
    """While it lasts, Spark lists folders with a few tasks for each core.  By default every
    folder of a month gets a task of its own, which costs more than listing it."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    return session_settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(tasks)})


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory).  Jobs write their tables, stream checkpoints and quarantine
    files below it, so every executor sees them and a lost executor loses
    nothing.  When the setting is absent, a local session gets a fresh folder
    under the system temp dir; a cluster session must name one.
    """
    conf = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for the cluster"
        )
    import tempfile

    path = tempfile.mkdtemp(prefix="tickerlake-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tickerlake/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable target."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``, with
    a declared schema when one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(os.path.join(tables_dir, f"{name}.parquet"))
