"""tickerlake: a PySpark engine for stock-quote time series.

The library turns landed raw quote records into cleaned, indicator-enriched
ticks stored as partitioned Parquet, and answers price, sector, risk and trend
reports over them.  Every public function is a DataFrame transformation or a
job that takes its paths as arguments; nothing is collected to the driver.

Subpackages:

* ``functions``  – column expressions (time parsing, title case, exact means)
* ``operators``  – cleaning, rolling indicators, quote assembly, monitoring
* ``sources``    – raw zone, keyed messages and the processed Parquet lake
* ``plans``      – the ETL jobs and the reports
* ``streaming``  – Structured Streaming versions of ingest and ETL
"""

__version__ = "0.1.0"
