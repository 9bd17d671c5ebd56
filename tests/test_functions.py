import datetime as dt

from pyspark.sql import functions as F

from paddock.functions.cleaning import display_name, null_markers, trim_columns
from paddock.functions.clock import date_plus_clock, duration_ms, iso_date
from paddock.functions.names import snake_case, snake_case_column


def test_snake_case_rule():
    cases = {"driverId": "driver_id", "fastestLapTime": "fastest_lap_time", "HTTPCode": "http_code",
             "q1": "q1", "fp1_date": "fp1_date", "ingestion_date": "ingestion_date",
             "positionText": "position_text", "sprintResultId": "sprint_result_id"}
    for name, want in cases.items():
        assert snake_case(name) == want


def test_snake_case_column_matches_python_rule(spark):
    names = ["driverId", "fastestLapTime", "HTTPCode", "q1", "fp1_date", "aBcDe", "URLPath2Go"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = dict(df.select("n", snake_case_column(F.col("n")).alias("s")).collect())
    assert got == {n: snake_case(n) for n in names}


def test_trim_keeps_tabs_and_markers_become_null(spark):
    df = spark.createDataFrame([(" a ", "\\N"), ("\ta\t", " \\N"), ("x", "x \\N"), ("y", "")],
                               "t string, m string")
    rows = null_markers(trim_columns(df, ["t"])).collect()
    assert [r.t for r in rows] == ["a", "\ta\t", "x", "y"]
    assert [r.m for r in rows] == [None, " \\N", "x \\N", ""]


def test_display_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([(None, "Stone"), ("\\N", "Stone"), ("Ada", "Stone")],
                               "f string, s string")
    assert [r[0] for r in df.select(display_name("f", "s")).collect()] == [None, "\\N Stone", "Ada Stone"]


def test_date_plus_clock_edges(spark):
    rows = [("2020-02-29", "07:45:59"), ("2020-02-29", "25:10:00"), ("2020-02-29", "\\N"),
            ("2020-02-29", None), ("2020-02-29", ""), ("2020-02-29", "7:45:00"),
            ("2020-2-29", "07:45:00"), ("2021-02-30", "07:45:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(date_plus_clock("d", "t", date_is_date=False)).collect()]
    assert got[0] == dt.datetime(2020, 2, 29, 7, 45)
    assert got[1] == dt.datetime(2020, 3, 1, 1, 10)
    assert got[2:] == [None] * 6


def test_iso_date(spark):
    df = spark.createDataFrame([("2021-03-07",), ("2021-3-7",), ("2021-02-30",), (None,)], "d string")
    assert [r[0] for r in df.select(iso_date("d")).collect()] == [dt.date(2021, 3, 7), None, None, None]


def test_duration_ms(spark):
    texts = ["1:27.452", "+5.478", "1:34:50.616", " 1:27.4 ", "\\N", None, "", "+1 Lap", "DNF",
             "87.452", "+1:02.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(duration_ms("t")).collect()]
    assert got == [87452, 5478, 5690616, 87400, None, None, None, None, None, 87452, 62500]
    lap = [r[0] for r in df.select(duration_ms("t", allow_hours=False, require_minutes=True)).collect()]
    assert lap == [87452, None, None, 87400, None, None, None, None, None, None, None]
