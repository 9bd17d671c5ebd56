"""Reports checked against plain Python computations over the same small tables."""

import csv
import io
from collections import defaultdict

import numpy as np
import pytest

from paddock.plans import analytics
from paddock.plans.silver import SilverFrames
from paddock.sources.datasets import read_table


@pytest.fixture(scope="module")
def frames(spark, sf001):
    return SilverFrames(spark, sf001)


def test_pit_stop_outliers(frames):
    stops = frames["pit_stops"].toPandas()
    timed = stops[stops.milliseconds.notna()]
    med = timed.groupby("race_id").milliseconds.median()
    want = {(r.race_id, r.driver_id, r.stop) for r in timed.itertuples()
            if r.milliseconds > 3 * med[r.race_id]}
    got = analytics.pit_stop_duration_outliers(frames["pit_stops"]).collect()
    assert {(r.race_id, r.driver_id, r.stop) for r in got} == want
    for r in got:
        assert r.race_median == pytest.approx(med[r.race_id])


def test_stints(frames):
    stops = frames["pit_stops"].toPandas()
    results = frames["results"].toPandas()
    laps = results.groupby(["race_id", "driver_id"]).laps.max()
    want = set()
    for (race, driver), n in laps.items():
        if not n or n <= 0:
            continue
        mine = stops[(stops.race_id == race) & (stops.driver_id == driver) & stops.lap.notna()]
        ends = sorted({int(x) for x in mine.lap if 1 <= x <= n - 1}) + [int(n)]
        start = 1
        for i, end in enumerate(ends, 1):
            want.add((race, driver, i, start, end, end - start + 1))
            start = end + 1
    got = {tuple(r) for r in analytics.stint_lengths(frames["pit_stops"], frames["results"]).collect()}
    assert got == want


def test_gap_to_leader(frames):
    laps = frames["lap_times"].toPandas()
    cum = {}
    for (race, driver), g in laps.groupby(["race_id", "driver_id"]):
        by_lap = dict(zip(g.lap, g.milliseconds))
        total, n = 0, 1
        while n in by_lap and not np.isnan(by_lap[n]):
            total += int(by_lap[n])
            cum[(race, driver, n)] = total
            n += 1
    leader = defaultdict(lambda: float("inf"))
    for (race, _, lap), v in cum.items():
        leader[(race, lap)] = min(leader[(race, lap)], v)
    want = {(r, d, lap, v, v - leader[(r, lap)]) for (r, d, lap), v in cum.items()}
    got = {tuple(x) for x in analytics.gap_to_leader_by_lap(frames["lap_times"]).collect()}
    assert got == want


def test_lap_position_changes(frames):
    laps = frames["lap_times"].toPandas()
    want = set()
    for (race, driver), g in laps.groupby(["race_id", "driver_id"]):
        pos = dict(zip(g.lap, g.position))
        gained = lost = 0
        for lap, p in pos.items():
            q = pos.get(lap - 1)
            if q is not None and not np.isnan(q) and not np.isnan(p):
                gained += max(0, int(q - p))
                lost += max(0, int(p - q))
        want.add((race, driver, len(g), gained, lost))
    got = {tuple(r) for r in analytics.lap_position_changes(frames["lap_times"]).collect()}
    assert got == want


def _landed(spark, tables_dir):
    return read_table(spark, tables_dir, "landing_lines").toPandas()


DECLARED_TYPES = {
    "results": ["i", "i", "i", "i", "i", "i", "i", "s", "i", "f", "i", "s", "i", "i", "i", "s", "s", "i"],
    "drivers": ["i", "s", "i", "s", "s", "s", "d", "s", "s"],
}


def _valid(value, kind):
    import datetime as dt
    import re
    if kind == "s" or value in ("\\N", ""):
        return True
    if kind == "i":
        return re.fullmatch(r"-?[0-9]+", value) is not None
    if kind == "f":
        return re.fullmatch(r"-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)", value) is not None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value) is None:
        return False
    try:
        dt.date.fromisoformat(value)
        return True
    except ValueError:
        return False
