"""The streaming jobs: waves of reading files with a stop and a restart in between,
readings that arrive a wave late, and a batch written twice, give the same rows as the
batch jobs over all readings."""

import datetime as dt
import math
import os
import random
import shutil

from meterlens import session
from meterlens.operators import readings as ops
from meterlens.plans import detection as jobs
from meterlens.sources import stores
from meterlens.streaming import daily_profiles as streaming
from meterlens.streaming import detection as scoring
from meterlens.streaming import silence


def _t(day, hour, minute=0):
    return dt.datetime(2016, 3, day, hour, minute)


# Made-up readings for the test: two meters, a NaN and a NULL reading, a
# missing timestamp and a repeated row.
WAVE_1 = [
    ("M1", _t(1, 0), 1.0), ("M1", _t(1, 0, 30), 3.0), ("M1", _t(1, 5), float("nan")),
    ("M1", _t(2, 7), 2.5), ("M2", _t(1, 23), 0.5), ("M2", _t(1, 23), 0.5), ("M2", None, 9.0),
]
WAVE_2 = [
    ("M1", _t(1, 0, 45), 5.0),  # late: updates a day of the first wave
    ("M1", _t(3, 12), None), ("M2", _t(2, 1), 4.0),
]
SCHEMA = "meter_id string, ts timestamp_ntz, kw double"


def _write_wave(spark, rows, inbox, name, schema=SCHEMA):
    staged = session.new_table_path(spark, f"wave_{name}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    for f in spark.read.parquet(staged).inputFiles():
        src = f.removeprefix("file:")
        shutil.copy(src, f"{inbox}/{name}-{src.rsplit('/', 1)[1]}")


def _as_dict(df):
    return {(r.meter_id, r.day): (list(r.power), r.n_hours) for r in df.collect()}


def _same(a, b):
    if set(a) != set(b):
        return False
    for key in a:
        (pa, na), (pb, nb) = a[key], b[key]
        if na != nb or len(pa) != len(pb):
            return False
        for x, y in zip(pa, pb):
            if (x is None) != (y is None) or (x is not None and not math.isclose(x, y)):
                return False
    return True


def test_streamed_profiles_equal_the_batch_job(spark):
    inbox = session.new_table_path(spark, "inbox").removeprefix("file:")
    table = session.new_table_path(spark, "streamed")
    checkpoint = session.new_table_path(spark, "streamed_checkpoint")
    os.makedirs(inbox)
    schema = spark.createDataFrame([], SCHEMA).schema
    for name, wave in (("w1", WAVE_1), ("w2", WAVE_2)):
        _write_wave(spark, wave, inbox, name)
        streaming.start(spark, inbox, table, checkpoint, schema=schema).awaitTermination()

    got = _as_dict(streaming.read_profiles(spark, table).select("meter_id", "day", "power", "n_hours"))
    every = spark.createDataFrame(WAVE_1 + WAVE_2, SCHEMA)
    want = _as_dict(ops.daily_profiles(every).select("meter_id", "day", "power", "n_hours"))
    assert _same(got, want)
    assert got[("M1", dt.date(2016, 3, 1))][0][0] == 3.0

    # Only the meter-days that a wave changed are written, and a batch that runs again
    # or stopped half-way changes nothing.
    second = spark.read.parquet(f"{table}/batch=1")
    assert {(r.meter_id, r.day.day) for r in second.collect()} == {("M1", 1), ("M1", 3), ("M2", 2)}
    streaming.append_batch(second.drop("attempt").limit(1), table, 1)
    assert _same(_as_dict(streaming.read_profiles(spark, table)), want)


def test_streamed_scores_belong_to_the_final_profiles(spark):
    # Made-up readings: one meter, a value an hour over 20 days. The last wave changes a
    # scored day and makes another invalid, with a negative value.
    def load(day, hour):
        return 1.0 + (day * 7 + hour * 5) % 11 / 4

    rows = [("M1", _t(day, hour), load(day, hour)) for day in range(1, 21) for hour in range(24)]
    late = [("M1", _t(16, 3, 30), 40.0), ("M1", _t(18, 3, 30), -90.0)]
    history = ops.valid_days(ops.daily_profiles(spark.createDataFrame(rows, SCHEMA)))
    models = stores.write_models(jobs.fit_on_history(history), session.new_table_path(spark, "models"))
    assert {r.trained_until.day for r in stores.read_models(spark, models).collect()} == {14}

    inbox, *paths = (session.new_table_path(spark, n) for n in ("scored_inbox", "days", "scores", "checkpoint"))
    inbox = inbox.removeprefix("file:")
    os.makedirs(inbox)
    for name, wave in (("w1", rows[:400]), ("w2", rows[400:]), ("w3", late)):
        _write_wave(spark, wave, inbox, name)
        scoring.start(spark, inbox, *paths[:2], models, paths[2], schema=spark.createDataFrame([], SCHEMA).schema).awaitTermination()

    def table(df):
        return {(r.day.day, r.model): (round(r["mean"], 9), round(r.score, 9), r.prediction) for r in df.collect()}

    final = ops.valid_days(ops.daily_profiles(spark.createDataFrame(rows + late, SCHEMA)))
    got = table(scoring.read_scores(spark, paths[1]))
    assert got == table(scoring.score_days(final, stores.read_models(spark, models)))
    assert {day for day, _ in got} == {15, 16, 17, 19, 20} and len(got) == 15


def brute_force_silences(lines, quiet=dt.timedelta(days=3)):
    """Silent spans of one table, from the state at every moment that can change it."""
    end, found = max(loaded for _, _, loaded in lines), set()
    for meter in {m for m, _, _ in lines}:
        own = [(ts, loaded) for m, ts, loaded in lines if m == meter and ts is not None and ts <= loaded]
        moments = sorted({t for ts, loaded in own for t in (loaded, ts + quiet) if min(x for _, x in own) <= t <= end})
        since = None
        for t in moments:
            silent = not any(ts > t - quiet for ts, loaded in own if loaded <= t)
            if silent and since is None:
                since = t
            elif not silent and since is not None:
                found.add((meter, since, t))
                since = None
        if since is not None:
            found.add((meter, since, None))
    return found


def test_silent_meters_are_found_in_any_batches(spark):
    # Made-up arrivals: meters with gaps, late lines, lines without a time and from the future.
    draw, start = random.Random(3), dt.datetime(2016, 3, 20)
    lines = []
    for meter in range(12):
        at = start + dt.timedelta(days=draw.randrange(4))
        for _ in range(draw.randrange(1, 12)):
            at += dt.timedelta(hours=draw.choice([6, 24, 24, 72, 100, 200]))
            late = dt.timedelta(hours=draw.choice([0, 1, 5, 5, 71, 72, 90]))
            lines.append((f"M{meter}", draw.choice([at - late] * 8 + [None, at + late + dt.timedelta(1)]), at))
    lines += [("M0", None, max(x for _, _, x in lines) + dt.timedelta(days=1))]
    lines.sort(key=lambda r: (r[2], r[0]))
    lines += [lines[-1]]
    schema = "meter_id string, ts timestamp_ntz, loaded_at timestamp_ntz"
    inbox, table, checkpoint = (session.new_table_path(spark, n) for n in ("silent_inbox", "silences", "silent_checkpoint"))
    inbox = inbox.removeprefix("file:")
    os.makedirs(inbox)
    cuts = [0, 7, 20, 21, 50, len(lines)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        _write_wave(spark, lines[a:b], inbox, f"w{i}", schema)
        if i != 1:  # two waves of files in one run
            silence.start(spark, inbox, table, checkpoint, files_per_batch=1, schema=spark.createDataFrame([], schema).schema).awaitTermination()
    found = [tuple(r) for r in silence.read_silences(spark, table).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force_silences(lines)
