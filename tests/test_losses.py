"""Jobs on missing load: equal to their checking SQL, and right on planted cases."""

import datetime as dt
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from compare import compare

from meterlens.operators import drops, evaluation, hidden_load, summaries
from meterlens.plans import losses


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["vacancy_runs", "theft_onset"])
def test_job_matches_sql(spark, name, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = compare(getattr(losses, name)(spark, tables_dir), getattr(losses, f"{name.upper()}_SQL"), tables_dir, tol=1e-8)
    assert not found, "\n".join(found)


def test_a_planted_drop_is_found(spark):
    start, draw = dt.date(2020, 1, 1), np.random.default_rng(1)
    season = 1 + 0.4 * np.sin(np.arange(200) / 30)
    rows = [(f"m{m}", start + dt.timedelta(d), float((m + 1) * season[d] * draw.uniform(0.95, 1.05) * (0.5 if m == 3 and d >= 120 else 1)))
            for m in range(12) for d in range(200)]
    rows.append(("short", start, 1.0))
    found = {r.meter_id: r for r in drops.load_drops(spark.createDataFrame(rows, "meter_id string, day date, load double")).collect()}
    assert found["m3"].onset == start + dt.timedelta(120) and abs(found["m3"].drop_share - 0.5) < 0.1
    assert found["short"].n_days == 1 and found["short"].onset is None
    assert all(r.drop_share < 0.15 for m, r in found.items() if m not in ("m3", "short") and r.drop_share)


def test_a_meter_that_reports_half_is_found(spark):
    draw = np.random.default_rng(2)
    loads = draw.uniform(0.1, 3, (6, 400))
    day = dt.date(2020, 1, 1)
    rows = [("all", day + dt.timedelta(h // 24), h % 24, float(loads[:, h].sum())) for h in range(400)]
    rows += [(f"m{m}", day + dt.timedelta(h // 24), h % 24, float(loads[m, h] / (2 if m == 4 else 1))) for m in range(6) for h in range(400)]
    rows += [("m5", day + dt.timedelta(99), 0, 1.0), ("gone", day, 0, None)]
    hourly = spark.createDataFrame(rows, "meter_id string, day date, hour int, kw double").repartition(3)
    found = {r.meter_id: r for r in hidden_load.hidden_loads(hourly, "all").collect()}
    assert {m: round(r.factor, 3) for m, r in found.items() if m != "gone"} == {f"m{m}": float(m == 4) for m in range(6)}
    assert found["m5"].n_hours == 400 and tuple(found["gone"])[1:] == (0, 0.0, None, None)
    assert abs(found["m4"].hidden_kwh - loads[4].sum() / 2) < 1e-3
    assert hidden_load.hidden_loads(hourly.limit(0), "all").count() == 0


def test_load_products_need_little_memory_for_many_hours():
    hours, meters = 5000, 60
    kw = np.random.default_rng(5).uniform(0, 2, (hours, meters))
    loads = pa.StructArray.from_arrays([pa.array([f"m{m}" for m in range(meters)] * hours), pa.array(kw.ravel())], ["meter_id", "kw"])
    lists = pa.ListArray.from_arrays(pa.array(np.arange(hours + 1) * meters, pa.int32()), loads)
    batch = pa.record_batch({"total": kw.sum(axis=1) + 1, "loads": lists})
    tracemalloc.start()
    [found] = hidden_load.load_products(iter([batch]), {f"m{m}": m for m in range(meters)})
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    table = np.zeros((meters, meters + 3))
    table[found["one"].to_numpy(), found["two"].to_numpy()] = found["value"].to_numpy()
    assert np.allclose(table, np.column_stack([kw.T @ kw, kw.sum(axis=0), np.full(meters, hours), kw.sum(axis=0)]))
    assert peak < kw.nbytes


def test_quantiles_of_any_months_stay_within_a_hundredth(spark):
    draw = np.random.default_rng(3)
    values = np.round(draw.gamma(2, 1, 60_000), 3)
    times = [dt.datetime(2020, 1 + i % 12, 1 + i % 28, i % 24) for i in range(len(values))]
    rows = list(zip(["m"] * len(values), times, values.tolist())) + [("m", None, 1.0), ("m", times[0], float("nan")), ("m", times[0], None)]
    stored = summaries.month_summaries(spark.createDataFrame(rows, "meter_id string, ts timestamp_ntz, kw double"))
    for months in (range(1, 13), (2, 7)):
        own = np.sort([v for v, t in zip(values, times) if t.month in months])
        chosen = stored.where(f"month(month) IN ({','.join(map(str, months))})")
        [r] = summaries.summary_quantiles(chosen, ["meter_id"], losses.QUANTILES).collect()
        assert r.n_readings == len(own)
        for name, q in losses.QUANTILES.items():
            low, high = np.searchsorted(own, r[name]), np.searchsorted(own, r[name], "right") - 1
            assert own[low] == r[name]
            assert low - 0.01 * len(own) - 1 <= q * (len(own) - 1) <= high + 0.01 * len(own) + 1


def test_thresholds_keep_to_the_allowed_false_alarms(spark, tmp_path):
    from meterlens.session import Scratch

    draw = np.random.default_rng(4)
    rows = [("dtc", int(i % 2), float(np.round(draw.beta(2 + i % 2, 2), 2))) for i in range(3000)] + [("gbt", 0, 0.5), ("gbt", 1, 0.7)]
    with Scratch(spark) as scratch:
        found = evaluation.alarm_thresholds(spark.createDataFrame(rows, "model string, label int, score double"), ["dtc", "gbt", "rfc"], [1, 10, 50], scratch).collect()
    assert len(found) == 9 and {(r.n_genuine, r.threshold) for r in found if r.model == "rfc"} == {(0, None)}
    assert {(r.threshold, r.false_share, r.caught_share) for r in found if r.model == "gbt"} == {(0.5, 0.0, 1.0)}
    genuine = np.array([s for m, label, s in rows if m == "dtc" and not label])
    for r in found:
        if r.model == "dtc":
            assert r.threshold == min(s for s in genuine if (genuine > s).mean() <= r.false_per_1000 / 1000)
            assert np.isclose(r.false_share, (genuine > r.threshold).mean())
            assert np.isclose(r.caught_share, np.mean([s > r.threshold for m, label, s in rows if m == "dtc" and label]))
