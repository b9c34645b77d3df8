"""Synthetic theft: the six tampering patterns and balanced training sets.

Each pattern is a column expression over the ``power`` array, applied to the
whole profile table at once. Random draws come from
``meterlens.functions.draws.uniform``, keyed by ``(meter_id, day)`` and a tag,
so the tampered table is the same on every evaluation and partitioning.

Patterns (after Jokar, Arianpoo and Leung, IEEE Trans. Smart Grid 2016):

1. scale: every hour times one factor alpha ~ U[0.1, 0.8).
2. outage: zero a run of ``duration`` ~ 4..23 hours starting at
   ``start_hour`` ~ 0..(23 - duration); hour 23 is never zeroed.
3. hourly scale: each hour times its own factor ~ U[0.1, 0.8).
4. scaled mean: each hour is the day's mean times its own factor.
5. flat mean: each hour is the day's mean (keeps the daily total).
6. reverse: the hours in reverse time order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.functions.arrays import HOURS, profile_mean, repeat_for, statistics_columns
from meterlens.functions.draws import uniform_between, uniform_int

DEFAULT_SEED = 42
FACTOR_LOW, FACTOR_HIGH = 0.1, 0.8
MIN_OUTAGE, MAX_OUTAGE = 4, 23
N_PATTERNS = 6
KEYS = ("meter_id", "day")

SAMPLE_COLUMNS = ["meter_id", "day", "attack", "label", "power", "mean", "std", "min", "max"]


def scale_factor(seed: int) -> Column:
    return uniform_between(seed, "scale", FACTOR_LOW, FACTOR_HIGH, *KEYS)


def outage_duration(seed: int) -> Column:
    return uniform_int(seed, "duration", MIN_OUTAGE, MAX_OUTAGE - MIN_OUTAGE + 1, *KEYS)


def outage_start(seed: int) -> Column:
    return uniform_int(seed, "start", 0, F.lit(HOURS) - outage_duration(seed), *KEYS)


def hourly_factors(seed: int, tag: str, hours: int = HOURS) -> Column:
    """``hours`` independent factors in [0.1, 0.8), one per hour."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(hours - 1)),
        lambda h: uniform_between(seed, F.concat(F.lit(tag), h.cast("string")), FACTOR_LOW, FACTOR_HIGH, *KEYS),
    )


def scaled(power: Column, seed: int) -> Column:
    return F.zip_with(power, repeat_for(scale_factor(seed), power), lambda v, alpha: v * alpha)


def outage(power: Column, seed: int) -> Column:
    start = outage_start(seed)
    window = F.struct(start.alias("start"), (start + outage_duration(seed)).alias("end"))
    zeroed = F.transform(
        repeat_for(window, power), lambda w, i: (i >= w["start"]) & (i < w["end"])
    )
    return F.zip_with(power, zeroed, lambda v, z: F.when(z, F.lit(0.0)).otherwise(v))


def hourly_scaled(power: Column, seed: int) -> Column:
    return F.zip_with(power, hourly_factors(seed, "hour"), lambda v, f: v * f)


def scaled_mean(power: Column, seed: int) -> Column:
    means = F.array_repeat(profile_mean(power), HOURS)
    return F.zip_with(means, hourly_factors(seed, "mean", HOURS), lambda mean, f: mean * f)


def flat_mean(power: Column) -> Column:
    return F.array_repeat(profile_mean(power), F.size(power))


def reversed_hours(power: Column) -> Column:
    return F.reverse(power)


def pattern(attack: Column, power: Column, seed: int) -> Column:
    """The tampered profile for pattern number ``attack`` (0 leaves it as is)."""
    return (
        F.when(attack == 1, scaled(power, seed))
        .when(attack == 2, outage(power, seed))
        .when(attack == 3, hourly_scaled(power, seed))
        .when(attack == 4, scaled_mean(power, seed))
        .when(attack == 5, flat_mean(power))
        .when(attack == 6, reversed_hours(power))
        .otherwise(power)
    )


def random_pattern(seed: int) -> Column:
    """A pattern number drawn uniformly from 1..6 per day."""
    return uniform_int(seed, "pick", 1, N_PATTERNS, *KEYS)


def attack_scale(prepared: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return prepared.select(
        "meter_id", "day", F.lit(1).alias("attack"), scale_factor(seed).alias("alpha"),
        scaled(F.col("power"), seed).alias("power"),
    )


def attack_outage(prepared: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return prepared.select(
        "meter_id", "day", F.lit(2).alias("attack"), outage_start(seed).alias("start_hour"),
        outage_duration(seed).alias("duration"), outage(F.col("power"), seed).alias("power"),
    )


def attack_hourly_scale(prepared: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return prepared.select(
        "meter_id", "day", F.lit(3).alias("attack"), hourly_factors(seed, "hour").alias("factors"),
        hourly_scaled(F.col("power"), seed).alias("power"),
    )


def attack_scaled_mean(prepared: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return prepared.select(
        "meter_id", "day", F.lit(4).alias("attack"), hourly_factors(seed, "mean").alias("factors"),
        scaled_mean(F.col("power"), seed).alias("power"),
    )


def attack_flat_mean(prepared: DataFrame) -> DataFrame:
    return prepared.select("meter_id", "day", F.lit(5).alias("attack"), flat_mean(F.col("power")).alias("power"))


def attack_reverse(prepared: DataFrame) -> DataFrame:
    return prepared.select("meter_id", "day", F.lit(6).alias("attack"), reversed_hours(F.col("power")).alias("power"))


def _with_tampered(prepared: DataFrame, seed: int) -> DataFrame:
    """Add ``_attack`` and ``_fake`` (the tampered power) in one projection and
    its statistics in the next, so the pattern expression is computed once
    per row rather than once per statistic."""
    staged = prepared.withColumn("_attack", random_pattern(seed))
    staged = staged.withColumn("_fake", pattern(F.col("_attack"), F.col("power"), seed))
    stats = statistics_columns("_fake")
    return staged.withColumns({f"_fake_{k}": v for k, v in stats.items()})


def attack_random(prepared: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A tampered copy of every day with a random pattern, labelled theft and
    with statistics recomputed. Validity is not re-checked: an outage day has
    at least four zeros by construction."""
    extra = [c for c in prepared.columns if c not in SAMPLE_COLUMNS]
    return _with_tampered(prepared, seed).select(
        "meter_id", "day", F.col("_attack").alias("attack"), F.lit(1).alias("label"),
        F.col("_fake").alias("power"), *[F.col(f"_fake_{k}").alias(k) for k in ("mean", "std", "min", "max")],
        *extra,
    )


def balanced_training_set(prepared: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every genuine day plus exactly one tampered copy, in a single scan.

    The two versions of a day are built as two structs and exploded, so the
    prepared table is read and computed once, not once per side of a union.
    Extra columns of ``prepared`` (a cluster id, say) are carried to both.
    """
    extra = [c for c in prepared.columns if c not in SAMPLE_COLUMNS]
    genuine = F.struct(
        F.lit(0).alias("attack"), F.lit(0).alias("label"), F.col("power").alias("power"),
        *[F.col(k).alias(k) for k in ("mean", "std", "min", "max")],
    )
    tampered = F.struct(
        F.col("_attack").alias("attack"), F.lit(1).alias("label"), F.col("_fake").alias("power"),
        *[F.col(f"_fake_{k}").alias(k) for k in ("mean", "std", "min", "max")],
    )
    return (
        _with_tampered(prepared, seed)
        .select("meter_id", "day", *extra, F.explode(F.array(genuine, tampered)).alias("_s"))
        .select("meter_id", "day", "_s.attack", "_s.label", "_s.power", "_s.mean", "_s.std", "_s.min", "_s.max", *extra)
    )


def attack_comparison(
    prepared: DataFrame,
    meter_ids: Sequence[str],
    patterns: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """For the listed meters, each day's genuine curve (pattern 0) beside the
    chosen patterns, as long ``(meter_id, day, attack, hour, kw)`` rows."""
    chosen = F.array(*[F.lit(int(p)) for p in patterns])
    return (
        prepared.where(F.col("meter_id").isin(list(meter_ids)))
        .select("meter_id", "day", "power", F.explode(chosen).alias("attack"))
        .select("meter_id", "day", "attack", F.posexplode(pattern(F.col("attack"), F.col("power"), seed)).alias("hour", "kw"))
        .withColumn("hour", F.col("hour").cast("int"))
    )
