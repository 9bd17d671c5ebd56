"""The silver and gold jobs against reference SQL over the same bronze tables."""

import pytest

from oracle import assert_same_rows, duck
from paddock.plans import analytics, gold, silver
from paddock.plans.sql import load_sql

CASES = [
    ("silver_drivers", silver.run_silver_drivers, False),
    ("silver_races", silver.run_silver_races, False),
    ("silver_results", silver.run_silver_results, False),
    ("silver_sprint_results", silver.run_silver_sprint_results, False),
    ("gold_season_standings", gold.run_gold_season_standings, True),
    ("silver_lap_times", silver.run_silver_lap_times, False),
    ("silver_pit_stops", silver.run_silver_pit_stops, False),
    ("laps_led", analytics.run_laps_led, False),
    ("fastest_lap_per_race", analytics.run_fastest_lap_per_race, False),
    ("lap_time_consistency", analytics.run_lap_time_consistency, False),
    ("pit_stop_summary", analytics.run_pit_stop_summary, False),
    ("season_calendar", analytics.run_season_calendar, False),
    ("race_winners", analytics.run_race_winners, False),
]


@pytest.mark.parametrize("name,job,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, ordered, scale):
    tables = f"{data_root}/{scale}"
    expected = duck(tables).execute(load_sql(name)).fetchdf()
    if ordered:
        expected = expected.sort_values("standing").reset_index(drop=True)
    assert_same_rows(job(spark, tables), expected, ordered=ordered)
