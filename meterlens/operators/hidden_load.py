"""Load that a building's own meter sees and its customers' meters don't report."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens import session

HOURS_AT_ONCE = 256


def nonnegative_factors(products: np.ndarray, targets: np.ndarray, tolerance: float = 1e-12) -> np.ndarray:
    """Factors ``b >= 0`` with the least ``b'Pb - 2t'b``, one coordinate at a time."""
    factors, slopes = np.zeros(len(targets)), -targets.astype(float)
    used = np.flatnonzero(np.diag(products) > 0)
    for _ in range(20_000):
        gained = 0.0
        for i in used:
            step = max(-slopes[i] / products[i, i], -factors[i])
            gained += products[i, i] * step * step
            factors[i] += step
            slopes += step * products[i]
        if gained <= tolerance * max(factors @ targets, np.finfo(float).tiny):
            break
    return factors


def load_products(batches: Iterator[pa.RecordBatch], place: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """Sums over hours (``total`` and the list ``loads``), as cells of a table with a row per
    meter: products with each meter's load and with the gap, hours with a load, and load.

    Loads stay in columns and few hours are spread out at once, so memory doesn't grow with
    the hours in a batch.
    """
    size = len(place)
    products, used = np.zeros((size, size + 1)), np.zeros((size, 2))
    for part in (b.slice(i, HOURS_AT_ONCE) for b in batches for i in range(0, b.num_rows, HOURS_AT_ONCE)):
        own = part.column("loads")
        flat = own.flatten()
        ids, kw = flat.field("meter_id").dictionary_encode(), flat.field("kw").to_numpy()
        meter = np.array([place[m] for m in ids.dictionary.to_pylist()], int)[ids.indices.to_numpy()]
        loads = np.zeros((part.num_rows, size))
        loads[np.repeat(np.arange(part.num_rows), own.value_lengths().to_numpy()), meter] = kw
        used += np.column_stack([np.bincount(meter, minlength=size), np.bincount(meter, kw, size)])
        products[:, :size] += loads.T @ loads
        products[:, size] += loads.T @ (part.column("total").to_numpy() - loads.sum(axis=1))
    table = np.hstack([products, used])
    one, two = np.nonzero(table)
    yield pa.record_batch({"one": one.astype(np.int32), "two": two.astype(np.int32), "value": table[one, two]})


def hidden_loads(hourly: DataFrame, building: str) -> DataFrame:
    """One row per other meter: ``n_hours``, ``metered_kwh``, ``factor`` and ``hidden_kwh``.

    The gap between the building meter and the sum of all others is explained by the
    others' loads, each times a factor of at least 0, with least squares over the hours in
    which the building meter has a value. Tasks add up products of loads over their hours;
    only one number per pair of meters leaves them, so the size of the last step depends
    on the building and not on the time covered.
    """
    session.ship_package()
    spark = hourly.sparkSession
    finite = hourly.where(F.abs("kw") < float("inf"))
    hours = finite.groupBy("day", "hour").agg(
        F.max(F.when(F.col("meter_id") == building, F.col("kw"))).alias("total"),
        F.collect_list(F.when(F.col("meter_id") != building, F.struct("meter_id", "kw"))).alias("loads"),
    ).where("total IS NOT NULL")
    meters = [r[0] for r in hourly.where(F.col("meter_id") != building).select("meter_id").distinct().orderBy("meter_id").collect()]
    place = {m: i for i, m in enumerate(meters)}

    sums = hours.mapInArrow(lambda batches: load_products(batches, place), "one int, two int, value double").groupBy("one", "two").agg(F.sum("value")).toArrow()
    table = np.zeros((len(meters), len(meters) + 3))
    table[sums.column(0).to_numpy(), sums.column(1).to_numpy()] = sums.column(2).to_numpy()
    factors = nonnegative_factors(table[:, : len(meters)], table[:, len(meters)])
    rows = [
        (m, int(n), float(kwh), float(f) if n else None, float(f * kwh) if n else None)
        for m, f, (n, kwh) in zip(meters, factors, table[:, -2:], strict=True)
    ]
    return spark.createDataFrame(rows, "meter_id string, n_hours long, metered_kwh double, factor double, hidden_kwh double")
