"""Form reports against plain Python over the smallest tables."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from paddock.plans import analytics, form
from paddock.plans.silver import SilverFrames


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_constructor_progression_ends_at_the_standings(spark, tables):
    rows = form.run_constructor_standings_progression(spark, tables).collect()
    last = {r.constructor_id: r.cumulative_points for r in sorted(rows, key=lambda r: r.race_order) if r.year == 2024}
    standings = analytics.run_constructor_season_standings(spark, tables, 2024).collect()
    assert last == pytest.approx({r.constructor_id: r.points or 0 for r in standings})
    assert len({(r.race_id, r.constructor_id) for r in rows}) == len(rows)


def test_qualifying_delta(spark, tables):
    f = SilverFrames(spark, tables)
    year = {r.race_id: r.year for r in f["races"].collect()}
    start = {}
    for q in sorted(f["qualifying"].where("position is not null").collect(), key=lambda q: q.qualify_id):
        start.setdefault((q.race_id, q.driver_id), q.position)
    expected = defaultdict(list)
    for r in f["results"].collect():
        if r.race_id in year and (r.race_id, r.driver_id) in start:
            expected[year[r.race_id], r.driver_id].append(start[r.race_id, r.driver_id] - r.position_order)
    found = {(r.year, r.driver_id): (r.races, r.avg_delta) for r in form.run_qualifying_to_race_delta(spark, tables).collect()}
    assert found == {k: (len(v), pytest.approx(np.mean(v))) for k, v in expected.items()}


def test_stint_pace(spark, tables):
    f, laps, expected = SilverFrames(spark, tables), defaultdict(dict), {}
    for r in f["lap_times"].where("milliseconds is not null").collect():
        laps[r.race_id, r.driver_id][r.lap] = r.milliseconds
    for s in analytics.run_stint_lengths(spark, tables).collect():
        inner = [(n, ms) for n, ms in laps[s.race_id, s.driver_id].items() if s.start_lap < n < s.end_lap]
        if len(inner) > 1:
            slope = np.polyfit(*zip(*inner), 1)[0]
            expected[s.race_id, s.driver_id, s.stint_no] = (len(inner), pytest.approx(slope, rel=1e-6, abs=2e-3))
    found = {(r.race_id, r.driver_id, r.stint_no): (r.laps, r.slope_ms) for r in form.run_stint_pace_degradation(spark, tables).collect()}
    assert found == expected


def test_battles(spark, tables):
    at = defaultdict(dict)
    for r in analytics.run_gap_to_leader_by_lap(spark, tables).collect():
        at[r.race_id, r.lap][r.driver_id] = r.cumulative_ms
    close = defaultdict(dict)
    for (race, lap), cars in at.items():
        for a, b in combinations(sorted(cars), 2):
            if abs(cars[a] - cars[b]) <= 1000:
                close[race, a, b][lap] = (abs(cars[a] - cars[b]), cars[a] <= cars[b])
    expected = set()
    for (race, a, b), laps in close.items():
        for start in (n for n in laps if n - 1 not in laps):
            end = start
            while end + 1 in laps:
                end += 1
            if end - start >= 2:
                swaps = sum(laps[n][1] != laps[n - 1][1] for n in range(start + 1, end + 1))
                expected.add((race, a, b, start, end, end - start + 1, min(laps[n][0] for n in range(start, end + 1)), swaps))
    found = form.run_on_track_battles(spark, tables).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
