"""Column expressions over daily load profiles held as ``array<double>``.

Every function here returns a Spark ``Column`` built from built-in SQL
functions, so the work stays inside the JVM and whole-stage code generation.
A missing hourly value is a NULL element; NaN is turned into NULL on entry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS = 24

# A finite decimal number, plain or with an exponent, such as 0.5, -0.1 or 5e-05.
DECIMAL_TOKEN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_power_text(text: str | Column) -> Column:
    """Type a profile rendered as ``[a, b, ...]`` text as ``array<double>``.

    The surrounding brackets are removed and the rest is split on commas. Each
    token is trimmed of white space; a finite decimal number becomes a double and any other
    token (``nan``, empty, ``x``, ``1.2.3``, ``None``) becomes NULL. ``[]`` gives
    an empty list and NULL text a NULL list. Order and count are kept.
    """
    inner = F.regexp_replace(_col(text), r"^\s*\[|\]\s*$", "")
    tokens = F.split(F.regexp_replace(inner, r"^\s+|\s+$|\s*(,)\s*", "$1"), ",")
    numbers = F.transform(tokens, lambda t: F.when(t.rlike(DECIMAL_TOKEN), t.cast("double")))
    values = F.transform(numbers, lambda x: F.when(F.abs(x) < float("inf"), x))
    return F.when(inner.rlike(r"^\s*$"), F.array().cast("array<double>")).otherwise(values)


def nan_to_null(c: str | Column) -> Column:
    """Scalar NaN becomes NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def nan_to_null_array(c: str | Column) -> Column:
    """NaN elements of an array become NULL; the array length is kept."""
    return F.transform(_col(c), lambda x: F.when(~F.isnan(x), x))


def is_valid_profile(power: str | Column, hours: int = HOURS, max_zeros: int = 2) -> Column:
    """True exactly when the day has ``hours`` values, all present and >= 0,
    with at most ``max_zeros`` zeros. Never NULL."""
    p = _col(power)
    complete = (F.size(p) == hours) & F.forall(
        p, lambda x: x.isNotNull() & ~F.isnan(x) & (x >= 0)
    )
    few_zeros = F.size(F.filter(p, lambda x: x == 0)) <= max_zeros
    return F.coalesce(complete & few_zeros, F.lit(False))


def valid_singleton(power: str | Column, hours: int = HOURS, max_zeros: int = 2) -> Column:
    """A one-element list holding the profile when it is valid, else empty.

    Exploding it keeps valid rows while evaluating ``power`` once per row: a
    plain filter on a projected column would be pushed below the projection
    with the whole ``power`` expression (a parse, say) copied into it.
    """
    return F.filter(F.array(_col(power)), lambda p: is_valid_profile(p, hours, max_zeros))


def present(power: str | Column) -> Column:
    """The non-NULL, non-NaN elements of a profile."""
    return F.filter(_col(power), lambda x: x.isNotNull() & ~F.isnan(x))


def array_sum(values: Column) -> Column:
    """Left fold sum of an array; 0.0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def profile_mean(power: str | Column) -> Column:
    """Mean of the present elements, NULL when there is none."""
    v = present(power)
    return F.try_divide(array_sum(v), F.size(v).cast("double"))


def profile_std(power: str | Column) -> Column:
    """Population standard deviation of the present elements (two passes).

    The mean rides in the fold's starting value: an outer expression used
    inside a lambda is evaluated again for every element, a start value once.
    """
    v = present(power)
    n = F.size(v).cast("double")
    start = F.struct(F.try_divide(array_sum(v), n).alias("mean"), F.lit(0.0).alias("sq"))
    sq = F.aggregate(
        v,
        start,
        lambda acc, x: F.struct(
            acc["mean"].alias("mean"),
            (acc["sq"] + (x - acc["mean"]) * (x - acc["mean"])).alias("sq"),
        ),
        lambda acc: acc["sq"],
    )
    return F.sqrt(F.try_divide(sq, n))


def repeat_for(value: Column, like: str | Column) -> Column:
    """``value`` repeated once per element of ``like``. Pairing an array with
    this (``zip_with``) hands a per-row value to a lambda after evaluating it
    once, where a direct reference would be evaluated for every element."""
    return F.array_repeat(value, F.size(_col(like)))


def profile_min(power: str | Column) -> Column:
    return F.array_min(present(power))


def profile_max(power: str | Column) -> Column:
    return F.array_max(present(power))


def statistics_columns(power: str | Column = "power") -> dict[str, Column]:
    """``mean``, ``std`` (population), ``min`` and ``max`` of a profile."""
    return {
        "mean": profile_mean(power),
        "std": profile_std(power),
        "min": profile_min(power),
        "max": profile_max(power),
    }


def n_present(power: str | Column) -> Column:
    """Number of present elements, as int."""
    return F.size(present(power)).cast("int")


def squared_distance(a: str | Column, b: str | Column) -> Column:
    """Squared Euclidean distance between two equal-length arrays."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return array_sum(diffs)


def dot(a: str | Column, b: str | Column) -> Column:
    return array_sum(F.zip_with(_col(a), _col(b), lambda x, y: x * y))


def render_power_text(power: str | Column) -> Column:
    """Render a profile as ``[a, b, ...]`` with ``nan`` for a missing element.

    Doubles are written in Java's shortest round-trip form, so the text parses
    back to the same values. A NULL list stays NULL.
    """
    p = _col(power)
    body = F.array_join(F.transform(p, lambda x: x.cast("string")), ", ", "nan")
    return F.when(p.isNotNull(), F.concat(F.lit("["), body, F.lit("]")))
