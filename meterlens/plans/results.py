"""Jobs over stored detector results: loading, per-cluster reports,
size-weighted roll-up with fallback, best-of, summaries and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlens import session
from meterlens.operators import results as ops
from meterlens.sources import tables


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.flat_results(spark, tables_dir)


def _clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.cluster_results(spark, tables_dir)


def metrics_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.load_stored_results(_flat(spark, tables_dir), _clustered(spark, tables_dir))


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.metrics_report(_clustered(spark, tables_dir))


def weighted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weighted_metrics(_clustered(spark, tables_dir))


def fallback_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = ops.fallback_metrics(_clustered(spark, tables_dir), _flat(spark, tables_dir))
    return out.drop("k", "silhouette")


def best_of_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.best_of_metrics(_clustered(spark, tables_dir), _flat(spark, tables_dir))


def metrics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    with session.Scratch(spark) as scratch:
        return session.materialize(ops.metrics_summary(_flat(spark, tables_dir), scratch), "metrics_summary")


def approx_metrics_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_metrics_quartiles(_flat(spark, tables_dir))


def missing_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.missing_metrics(_flat(spark, tables_dir))


def clustering_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.clustering_gain(_clustered(spark, tables_dir), _flat(spark, tables_dir))


def rollup_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole roll-up job; writes the final results table."""
    final = ops.rollup_results(_clustered(spark, tables_dir), _flat(spark, tables_dir))
    return session.materialize(final, "final_results")


# Checking SQL (DuckDB, tables as views named after them) stating what the
# jobs above return; tests compare each job with it.

_M = tables.METRIC_COLUMNS


def _is_nan(x: str) -> str:
    # Stored metrics are widened 32-bit floats whose NaN payload DuckDB's
    # isnan does not recognise; their text form is still 'nan'.
    return f"(isnan({x}) OR lower(CAST({x} AS VARCHAR)) IN ('nan', '-nan'))"


def _nn(x: str) -> str:
    return f"CASE WHEN {_is_nan(x)} THEN NULL ELSE {x} END"


def _nn_list(x: str) -> str:
    return f"list_transform({x}, lambda v: CASE WHEN {_is_nan('v')} THEN NULL ELSE v END)"


_FLAT = "SELECT id, " + ", ".join(f"{_nn(m)} AS {m}" for m in _M) + " FROM flat_results"
_CLUSTERED = (
    f"SELECT id, k, {_nn('silhouette')} AS silhouette, n_per_k, "
    + ", ".join(f"{_nn_list(m)} AS {m}" for m in _M) + " FROM cluster_results"
)

FLAT_RESULTS_SQL = _FLAT

METRICS_STORE_ROUNDTRIP_SQL = (
    "SELECT coalesce(f.id, c.id) AS id, " + ", ".join(f"f.{m}" for m in _M)
    + ", c.k, c.silhouette, c.n_per_k, " + ", ".join(f"c.{m} AS c_{m}" for m in _M)
    + f" FROM ({_FLAT}) f FULL OUTER JOIN ({_CLUSTERED}) c ON f.id = c.id"
)

METRICS_REPORT_SQL = f"""
SELECT id, CAST(i - 1 AS INTEGER) AS cluster, model, CAST(n_per_k[i] AS INTEGER) AS n_days,
       CASE model WHEN 'dtc' THEN dtc_acc[i] WHEN 'rfc' THEN rfc_acc[i] ELSE gbt_acc[i] END AS accuracy,
       CASE model WHEN 'dtc' THEN dtc_auroc[i] WHEN 'rfc' THEN rfc_auroc[i] ELSE gbt_auroc[i] END AS auroc,
       CASE model WHEN 'dtc' THEN dtc_auprc[i] WHEN 'rfc' THEN rfc_auprc[i] ELSE gbt_auprc[i] END AS auprc
FROM (SELECT *, unnest(range(1, len(n_per_k) + 1)) AS i FROM ({_CLUSTERED}))
CROSS JOIN (VALUES ('dtc'), ('rfc'), ('gbt')) AS m(model)
"""


def _weighted(m: str) -> str:
    return (
        f"CASE WHEN len({m}) = len(n_per_k) AND len(list_filter({m}, lambda x: x IS NULL OR {_is_nan('x')})) = 0 "
        f"AND list_sum(n_per_k) <> 0 THEN list_sum(list_transform(list_zip(n_per_k, {m}), lambda z: z[1] * z[2])) "
        f"/ list_sum(n_per_k) END"
    )


WEIGHTED_METRICS_SQL = (
    "SELECT id, k, silhouette, " + ", ".join(f"{_weighted(m)} AS {m}_agg" for m in _M) + f" FROM ({_CLUSTERED})"
)

_FALLBACK_FULL = (
    "SELECT w.id, w.k, w.silhouette, CASE WHEN w.dtc_acc_agg IS NULL THEN 'flat' ELSE 'clustered' END AS source, "
    + ", ".join(f"CASE WHEN w.dtc_acc_agg IS NULL THEN f.{m} ELSE w.{m}_agg END AS {m}" for m in _M)
    + f" FROM ({WEIGHTED_METRICS_SQL}) w LEFT JOIN ({_FLAT}) f ON w.id = f.id"
)

FALLBACK_METRICS_SQL = "SELECT id, source, " + ", ".join(_M) + f" FROM ({_FALLBACK_FULL})"

BEST_OF_METRICS_SQL = (
    "SELECT b.id, " + ", ".join(f"greatest(b.{m}, f.{m}) AS {m}" for m in _M)
    + f" FROM ({FALLBACK_METRICS_SQL}) b LEFT JOIN ({_FLAT}) f ON b.id = f.id"
)

_LONG = f"UNPIVOT ({_FLAT}) ON {', '.join(_M)} INTO NAME metric VALUE value"
_NAMES = "(VALUES " + ", ".join(f"('{m}')" for m in _M) + ") AS names(metric)"

METRICS_SUMMARY_SQL = f"""
WITH v AS (SELECT metric, value FROM ({_LONG}) WHERE value IS NOT NULL),
s AS (
  SELECT metric, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
         quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
         max(value) AS max
  FROM v GROUP BY metric
)
SELECT names.metric, coalesce(n, 0) AS n, mean, CASE WHEN n >= 2 THEN std END AS std, min, p25, p50, p75, max
FROM {_NAMES} LEFT JOIN s USING (metric)
"""

MISSING_METRICS_SQL = f"""
WITH f AS ({_FLAT}),
v AS ({" UNION ALL ".join(f"SELECT '{m}' AS metric, id FROM f WHERE {m} IS NULL" for m in _M)}),
s AS (SELECT metric, count(*) AS n_missing, list(id ORDER BY id) AS ids FROM v GROUP BY metric)
SELECT names.metric, coalesce(n_missing, 0) AS n_missing, coalesce(ids, CAST([] AS VARCHAR[])) AS ids
FROM {_NAMES} LEFT JOIN s USING (metric)
"""

ROLLUP_RESULTS_SQL = (
    "SELECT b.id, b.k, b.silhouette, c.n_per_k, CAST(list_sum(c.n_per_k) AS BIGINT) AS n_days, b.source, "
    + ", ".join(f"b.{m}" for m in _M)
    + f" FROM ({_FALLBACK_FULL}) b JOIN cluster_results c ON b.id = c.id"
)
