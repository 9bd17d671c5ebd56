"""The championship lead, race entries, result history and row accounts against plain Python."""

from collections import Counter, defaultdict

import pytest

from paddock.plans import form, gold, records
from paddock.plans.silver import SilverFrames


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_championship_lead(spark, tables):
    f = SilverFrames(spark, tables)
    drivers = {r.driver_id for r in f["drivers"].collect()}
    rows, seasons, expected = defaultdict(list), defaultdict(list), []
    for r in gold.weekend_points(f["results"], f["sprint_results"]).collect():
        if r.driver_id in drivers:
            rows[r.race_id].append(r)
    for r in f["races"].collect():
        seasons[r.year].append((r.date is None, r.date, r.race_id))
    for year, races in seasons.items():
        total, wins, leader = Counter(), Counter(), None
        for order, (*_, race) in enumerate(sorted(races), 1):
            for r in rows[race]:
                total[r.driver_id] += r.points or 0.0
                wins[r.driver_id] += r.race_position == 1
            if total:
                first, *others = sorted(total, key=lambda d: (-total[d], -wins[d], d))
                margin = total[first] - total[others[0]] if others else None
                expected.append((year, order, race, first, total[first], margin, leader not in (None, first)))
                leader = first
    found = form.run_championship_lead(spark, tables).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:3]) == sorted(expected, key=lambda r: r[:3])


def test_race_entries(spark, tables):
    f = SilverFrames(spark, tables)
    results = {r.result_id: r for r in f["results"].collect()}
    races = {r.race_id: r for r in f["races"].collect()}
    stops, laps = defaultdict(list), defaultdict(list)
    for found, name in ((stops, "pit_stops"), (laps, "lap_times")):
        for r in f[name].collect():
            found[r.race_id, r.driver_id].append(r.milliseconds)
    entries = records.run_gold_race_entries(spark, tables).collect()
    assert sorted(e.result_id for e in entries) == sorted(results)
    for e in entries:
        key, race = (e.race_id, e.driver_id), races.get(e.race_id)
        assert (e.year, e.race_name) == ((race.year, race.name) if race else (None, None))
        assert (e.pit_stops, e.timed_laps) == (len(stops[key]), len(laps[key]))
        assert e.best_lap_ms == min((ms for ms in laps[key] if ms is not None), default=None)


def test_race_entries_without_rows(spark, sf001):
    f = SilverFrames(spark, sf001)
    empty = {name: f[name].limit(0) for name in ("results", "races", "circuits", "drivers", "constructors", "status_codes",
                                                 "qualifying", "pit_stops", "lap_times")}
    store = records.fresh_store(spark, "entries")
    store.publish("gold", "race_entries", records.race_entries(empty), split_by="year")
    assert store.read("gold", "race_entries").count() == 0


def test_results_history(spark, tables):
    history = records.run_results_version_history(spark, tables)
    current = [r.asDict() for r in history.where("is_current").drop("version_no", "valid_from", "valid_to", "is_current").collect()]
    stored = {r.result_id: r.asDict() for r in SilverFrames(spark, tables)["results_all_rows"].drop("ingestion_date").collect()}
    assert {r["result_id"]: r for r in current} == stored and len(current) == len(stored)
    versions = defaultdict(list)
    for r in sorted(history.collect(), key=lambda r: (r.result_id, r.version_no)):
        versions[r.result_id].append(r)
    for found in versions.values():
        assert [r.version_no for r in found] == list(range(1, len(found) + 1))
        assert [r.valid_to for r in found] == [*[r.valid_from for r in found[1:]], None]
        assert all(a[:18] != b[:18] for a, b in zip(found, found[1:]))


def test_reconciliation(spark, tables):
    f = SilverFrames(spark, tables)
    found = {r.dataset: r for r in records.run_layer_reconciliation(spark, tables).collect()}
    assert set(found) == set(records.DATASETS)
    ids = {c: {r[0] for r in f[t].select(c).collect()} for c, t in records.REFERENCES.items()}
    for name, r in found.items():
        bronze, silver = [tuple(x) for x in f.bronze(name).collect()], f[name].collect()
        assert r.bronze_rows == len(bronze) == r.copy_rows + r.superseded_rows + r.dropped_rows + r.silver_rows
        assert r.copy_rows == len(bronze) - len(set(bronze)) and r.silver_rows == len(silver)
        assert name == "results" or r.dropped_rows == 0
        assert r.orphan_rows == sum(any(c in x and x[c] is not None and x[c] not in ids[c] for c in ids) for x in map(
            lambda row: row.asDict(), silver))
