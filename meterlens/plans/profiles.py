"""Jobs over exported profile sheets: typing, preparation, augmentation,
features and clustering. Each job takes a Spark session and the folder of
landed tables and returns a DataFrame; jobs that publish a table write it
under the session's shared folder first (see :mod:`meterlens.session`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens import session
from meterlens.models import grouped, pooled
from meterlens.operators import attacks, clustering, features, profiles
from meterlens.sources import profile_csv, stores, tables

SEED = attacks.DEFAULT_SEED
STUDY_METER = "Apt50000"


def sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.profile_sheets(spark, tables_dir)


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.parse_profile_text(sheets(spark, tables_dir))


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.prepare_profiles(sheets(spark, tables_dir))


def samples(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return attacks.balanced_training_set(prepared(spark, tables_dir), seed)


def parse_profile_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed(spark, tables_dir)


def validate_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.validate_profiles(parsed(spark, tables_dir))


def profile_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_statistics(parsed(spark, tables_dir)).select("row_index", "mean", "std", "min", "max")


def label_genuine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.label_genuine(parsed(spark, tables_dir))


def filter_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid days from 2015-01-01 (inclusive) to 2016-07-01 (exclusive)."""
    return profiles.filter_profiles(
        profiles.validate_profiles(parsed(spark, tables_dir)),
        from_day="2015-01-01", to_day="2016-07-01", is_valid=True,
    )


def prepare_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole preparation job; writes the prepared profile table."""
    path = stores.write_profile_store(prepared(spark, tables_dir), session.new_table_path(spark, "prepared_profiles"))
    return stores.read_profile_store(spark, path).select(*profiles.PREPARED_COLUMNS)


def hour_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.hour_columns(prepared(spark, tables_dir))


def sample_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.sample_keys(prepared(spark, tables_dir))


def select_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.select_meters(prepared(spark, tables_dir), [STUDY_METER])


def latest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.latest_profiles(prepared(spark, tables_dir), 7)


def days_per_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.days_per_meter(prepared(spark, tables_dir))


def features_28(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.features_28(prepared(spark, tables_dir))


def features_24(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.features_24(prepared(spark, tables_dir))


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.encode_labels(samples(spark, tables_dir))


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.random_split(samples(spark, tables_dir)).select("meter_id", "day", "attack", "split")


def time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.time_split(prepared(spark, tables_dir)).select("meter_id", "day", "split")


def attack_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attacks.attack_scale(prepared(spark, tables_dir), SEED)


def attack_outage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attacks.attack_outage(prepared(spark, tables_dir), SEED)


def attack_hourly_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attacks.attack_hourly_scale(prepared(spark, tables_dir), SEED)


def attack_scaled_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attacks.attack_scaled_mean(prepared(spark, tables_dir), SEED)


def attack_flat_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attacks.attack_flat_mean(prepared(spark, tables_dir))


def attack_reverse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attacks.attack_reverse(prepared(spark, tables_dir))


def attack_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attacks.attack_random(prepared(spark, tables_dir), SEED)


def balanced_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples(spark, tables_dir)


def attack_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study meter's days: genuine, flat-mean and reversed curves."""
    return attacks.attack_comparison(prepared(spark, tables_dir), [STUDY_METER], [0, 5, 6], SEED)


def profile_store_roundtrip(spark: SparkSession, tables_dir: str, part: str = "test") -> DataFrame:
    """Write the prepared profiles to a month-partitioned table and read back
    one part (here the test part, days from 2016-07-01)."""
    path = stores.write_profile_store(prepared(spark, tables_dir), session.new_table_path(spark, "profile_store"))
    return stores.read_profile_store(spark, path, part).select(*profiles.PREPARED_COLUMNS)


def profile_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed sheets as a profile CSV and read the file back."""
    path = profile_csv.write_profile_csv(parsed(spark, tables_dir), session.new_table_path(spark, "profile_csv"))
    return profile_csv.read_profile_csv(spark, path)


def profile_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every typed profile with a list as a JSON line."""
    records = session.materialize(stores.profile_json_records(parsed(spark, tables_dir)), "profile_json_records")
    stores.write_json_lines(records, session.new_table_path(spark, "profile_json"))
    return records


def kmeans_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grouped.kmeans_centroids(features.features_28(prepared(spark, tables_dir)), ["meter_id"], k=3, seed=1)


def kmeans_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    sweep = grouped.kmeans_sweep(features.features_28(prepared(spark, tables_dir)), ["meter_id"], range(2, 8), seed=1)
    return sweep.select("meter_id", "k", "cost", "silhouette")


def cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole clustering job: per meter, sweep k = 2..7, choose k by
    silhouette and report k, silhouette and cluster sizes; writes the report."""
    with session.Scratch(spark) as scratch:
        feats = scratch.materialize(features.features_28(prepared(spark, tables_dir)), "features")
        sweep = scratch.materialize(grouped.kmeans_sweep(feats, ["meter_id"], range(2, 8), seed=1), "kmeans_sweep")
        return _write_cluster_report(feats, sweep)


def _write_cluster_report(feats: DataFrame, sweep: DataFrame) -> DataFrame:
    chosen = clustering.best_k(sweep, ["meter_id"])
    n_days = feats.groupBy("meter_id").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    report = (
        n_days.join(chosen, "meter_id", "left")
        .join(sweep.select("meter_id", F.col("k").alias("best_k"), "sizes"), ["meter_id", "best_k"], "left")
        .select(
            "meter_id",
            F.coalesce("best_k", F.lit(1)).alias("k"),
            "silhouette",
            F.coalesce("sizes", F.array("_n")).alias("n_per_k"),
        )
    )
    return session.materialize(report, "cluster_report")


def pca_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten principal components of each day's 28 features, fitted per meter."""
    return grouped.pca_features(features.features_28(prepared(spark, tables_dir)), ["meter_id"], k=10)


def pca_features_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten principal components fitted over the whole fleet with MLlib."""
    return pooled.pooled_pca(features.features_28(prepared(spark, tables_dir)), k=10)


# Checking SQL (DuckDB, tables as views named after them) stating what the
# deterministic jobs above return; tests compare each job with it.

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_BRACKETS = r"^\s*\[|\]\s*$"


def _parse_sql(text: str) -> str:
    inner = f"regexp_replace({text}, '{_BRACKETS}', '', 'g')"
    return (
        f"CASE WHEN {text} IS NULL THEN NULL WHEN trim({inner}) = '' THEN CAST([] AS DOUBLE[]) "
        f"ELSE list_transform(string_split({inner}, ','), lambda t: CASE WHEN regexp_full_match(trim(t), '{_DECIMAL}') "
        f"THEN CAST(trim(t) AS DOUBLE) END) END"
    )


_VALID = (
    "coalesce(len(power) = 24 AND len(list_filter(power, lambda x: x IS NULL OR isnan(x) OR x < 0)) = 0"
    " AND len(list_filter(power, lambda x: x = 0)) <= 2, false)"
)
_PRESENT = "list_filter(power, lambda x: x IS NOT NULL)"

PARSE_PROFILE_TEXT_SQL = f"""
SELECT row_index, CAST(date AS DATE) AS day, id AS meter_id, {_parse_sql('power')} AS power FROM profile_sheets
"""

VALIDATE_PROFILES_SQL = f"SELECT *, {_VALID} AS is_valid FROM ({PARSE_PROFILE_TEXT_SQL})"

_STATS = f"""
  SELECT *, list_sum({_PRESENT}) / len({_PRESENT}) AS mean FROM ({{src}})
"""


def _with_stats(src: str) -> str:
    return f"""
SELECT * EXCLUDE (mean), mean,
       sqrt(list_sum(list_transform({_PRESENT}, lambda x: (x - mean) * (x - mean))) / len({_PRESENT})) AS std,
       list_min({_PRESENT}) AS min, list_max({_PRESENT}) AS max
FROM ({_STATS.format(src=src)})
"""


PROFILE_STATISTICS_SQL = f"SELECT row_index, mean, std, min, max FROM ({_with_stats(PARSE_PROFILE_TEXT_SQL)})"

LABEL_GENUINE_SQL = f"SELECT *, 0 AS label, 0 AS attack FROM ({PARSE_PROFILE_TEXT_SQL})"

FILTER_PROFILES_SQL = f"""
SELECT * FROM ({VALIDATE_PROFILES_SQL})
WHERE day >= DATE '2015-01-01' AND day < DATE '2016-07-01' AND is_valid
"""

_DEDUPED = f"""
SELECT CAST(date AS DATE) AS day, id AS meter_id, {_parse_sql('power')} AS power
FROM (SELECT id, date, arg_min(power, row_index) AS power FROM profile_sheets GROUP BY id, date)
"""

PREPARE_PROFILES_SQL = f"""
SELECT meter_id, day, power, mean, std, min, max, 0 AS attack, 0 AS label
FROM ({_with_stats(f"SELECT * FROM ({_DEDUPED}) WHERE {_VALID}")})
"""

HOUR_COLUMNS_SQL = "SELECT meter_id, day, " + ", ".join(f"power[{h + 1}] AS H{h}" for h in range(24)) + (
    f", mean AS S0, std AS S1, min AS S2, max AS S3 FROM ({PREPARE_PROFILES_SQL})"
)

SAMPLE_KEYS_SQL = f"""
SELECT meter_id, day, attack, meter_id || '-' || strftime(day, '%Y-%m-%d') || '-' || CAST(attack AS VARCHAR) AS uid
FROM ({PREPARE_PROFILES_SQL})
"""

SELECT_METERS_SQL = f"SELECT * FROM ({PREPARE_PROFILES_SQL}) WHERE meter_id IN ('{STUDY_METER}')"

LATEST_PROFILES_SQL = f"""
SELECT meter_id, day, CAST(rank AS INTEGER) AS rank, power FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY day DESC) AS rank FROM ({PREPARE_PROFILES_SQL})
) WHERE rank <= 7
"""

DAYS_PER_METER_SQL = f"SELECT meter_id, count(*) AS n_days FROM ({PREPARE_PROFILES_SQL}) GROUP BY meter_id"

FEATURES_28_SQL = f"""
SELECT meter_id, day, attack, label, list_concat(power, [mean, std, min, max]) AS features FROM ({PREPARE_PROFILES_SQL})
"""

FEATURES_24_SQL = f"SELECT meter_id, day, label, power AS features FROM ({PREPARE_PROFILES_SQL})"

TIME_SPLIT_SQL = f"""
SELECT meter_id, day, CASE WHEN day < DATE '2016-07-01' THEN 'train' ELSE 'test' END AS split FROM ({PREPARE_PROFILES_SQL})
"""

PROFILE_STORE_ROUNDTRIP_SQL = f"SELECT * FROM ({PREPARE_PROFILES_SQL}) WHERE day >= DATE '2016-07-01'"

PROFILE_CSV_ROUNDTRIP_SQL = PARSE_PROFILE_TEXT_SQL


def _u(tag: str) -> str:
    """The keyed uniform draw of meterlens.functions.draws in DuckDB."""
    text = f"concat_ws('|', '{SEED}', meter_id, strftime(day, '%Y-%m-%d'), {tag})"
    return f"(CAST('0x' || substr(md5({text}), 1, 8) AS BIGINT) / 4294967296.0)"


_SPAN = repr(attacks.FACTOR_HIGH - attacks.FACTOR_LOW)
_ALPHA = f"({attacks.FACTOR_LOW} + {_SPAN} * {_u(repr('scale'))})"
_DURATION = f"CAST(4 + floor(20 * {_u(repr('duration'))}) AS INTEGER)"
_START = f"CAST(floor((24 - {_DURATION}) * {_u(repr('start'))}) AS INTEGER)"


def _factors(tag: str) -> str:
    return f"list_transform(range(24), lambda h: {attacks.FACTOR_LOW} + {_SPAN} * {_u(f"'{tag}' || CAST(h AS VARCHAR)")})"


_MEAN = "(list_sum(power) / len(power))"
_PATTERNS = {
    1: f"list_transform(power, lambda v: v * {_ALPHA})",
    2: f"list_transform(power, lambda v, i: CASE WHEN i - 1 >= {_START} AND i - 1 < {_START} + {_DURATION} THEN 0.0 ELSE v END)",
    3: f"list_transform(list_zip(power, {_factors('hour')}), lambda z: z[1] * z[2])",
    4: f"list_transform({_factors('mean')}, lambda f: {_MEAN} * f)",
    5: f"list_transform(power, lambda v: {_MEAN})",
    6: "list_reverse(power)",
}
_PICK = f"CAST(1 + floor(6 * {_u(repr('pick'))}) AS INTEGER)"

ATTACK_SCALE_SQL = f"SELECT meter_id, day, 1 AS attack, {_ALPHA} AS alpha, {_PATTERNS[1]} AS power FROM ({PREPARE_PROFILES_SQL})"
ATTACK_OUTAGE_SQL = (
    f"SELECT meter_id, day, 2 AS attack, {_START} AS start_hour, {_DURATION} AS duration, {_PATTERNS[2]} AS power "
    f"FROM ({PREPARE_PROFILES_SQL})"
)
ATTACK_HOURLY_SCALE_SQL = (
    f"SELECT meter_id, day, 3 AS attack, {_factors('hour')} AS factors, {_PATTERNS[3]} AS power FROM ({PREPARE_PROFILES_SQL})"
)
ATTACK_SCALED_MEAN_SQL = (
    f"SELECT meter_id, day, 4 AS attack, {_factors('mean')} AS factors, {_PATTERNS[4]} AS power FROM ({PREPARE_PROFILES_SQL})"
)
ATTACK_FLAT_MEAN_SQL = f"SELECT meter_id, day, 5 AS attack, {_PATTERNS[5]} AS power FROM ({PREPARE_PROFILES_SQL})"
ATTACK_REVERSE_SQL = f"SELECT meter_id, day, 6 AS attack, {_PATTERNS[6]} AS power FROM ({PREPARE_PROFILES_SQL})"

_TAMPERED = "CASE " + " ".join(f"WHEN attack = {k} THEN {v}" for k, v in _PATTERNS.items()) + " END"

ATTACK_RANDOM_SQL = f"""
SELECT meter_id, day, attack, 1 AS label, power, mean, std, min, max FROM ({_with_stats(f'''
  SELECT meter_id, day, attack, {_TAMPERED} AS power FROM (
    SELECT meter_id, day, power, {_PICK} AS attack FROM ({PREPARE_PROFILES_SQL})
  )''')})
"""

BALANCED_TRAINING_SET_SQL = f"""
SELECT meter_id, day, attack, label, power, mean, std, min, max FROM ({PREPARE_PROFILES_SQL})
UNION ALL {ATTACK_RANDOM_SQL}
"""

ENCODE_LABELS_SQL = f"""
SELECT meter_id, day, attack, CASE WHEN attack > 0 THEN 1.0 ELSE 0.0 END AS label_index FROM ({BALANCED_TRAINING_SET_SQL})
"""

RANDOM_SPLIT_SQL = f"""
SELECT meter_id, day, attack, CASE WHEN {_u(repr('split'))} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM ({BALANCED_TRAINING_SET_SQL})
"""

ATTACK_COMPARISON_SQL = f"""
WITH chosen AS (
  SELECT meter_id, day, 0 AS attack, power FROM ({PREPARE_PROFILES_SQL}) WHERE meter_id = '{STUDY_METER}'
  UNION ALL
  SELECT meter_id, day, 5, {_PATTERNS[5]} FROM ({PREPARE_PROFILES_SQL}) WHERE meter_id = '{STUDY_METER}'
  UNION ALL
  SELECT meter_id, day, 6, {_PATTERNS[6]} FROM ({PREPARE_PROFILES_SQL}) WHERE meter_id = '{STUDY_METER}'
)
SELECT meter_id, day, attack, CAST(generate_subscripts(power, 1) - 1 AS INTEGER) AS hour, unnest(power) AS kw FROM chosen
"""
