"""Landed tables of the meter fleet, read from a folder of Parquet files.

``tables_dir`` is a folder holding ``<name>.parquet`` for each table:

* ``apt_readings``: interval readings landed from per-apartment CSV files
  (``meter_id, source_file, ts, kw, loaded_at``).
* ``coded_logs``: coded half-hourly logs (``meter_id, code, value, source_file``).
* ``profile_sheets``: exported daily profiles with the list as text
  (``row_index, date, id, power``).
* ``flat_results`` and ``cluster_results``: stored detector results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "apt_readings"
CODED_LOGS = "coded_logs"
PROFILE_SHEETS = "profile_sheets"
FLAT_RESULTS = "flat_results"
CLUSTER_RESULTS = "cluster_results"

METRIC_PREFIXES = ("dtc", "rfc", "gbt")
METRIC_KINDS = ("acc", "auroc", "auprc")
METRIC_COLUMNS = tuple(f"{p}_{k}" for p in METRIC_PREFIXES for k in METRIC_KINDS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, READINGS)


def coded_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, CODED_LOGS)


def profile_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, PROFILE_SHEETS)


def flat_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, FLAT_RESULTS)


def cluster_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, CLUSTER_RESULTS)
