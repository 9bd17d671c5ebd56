"""Declared datasets: column order, types and declared nullability.

The landing CSV files carry no type information, so every dataset is read with
the schema declared here and never inferred. Id columns are 64-bit. A ``!``
after a type marks a column declared non-nullable; the load does not enforce it
(Spark's CSV source makes every field nullable), so it is kept as metadata and
checked by a separate report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The declared columns of the ten source datasets, in file order.
DECLARED_COLUMNS: dict[str, str] = {
    "circuits": "circuitId bigint!, circuitRef int!, name string!, location string, "
                "country string, lat float, lng float, alt int, url string!",
    "constructors": "constructorId bigint!, constructorRef string!, name string!, "
                    "nationality string, url string!",
    "drivers": "driverId bigint!, driverRef string!, number int, code string, "
               "forename string!, surname string!, dob date, nationality string, url string!",
    "lap_times": "raceId bigint!, driverId bigint!, lap int!, position int, time string, "
                 "milliseconds int",
    "pit_stops": "raceId bigint!, driverId bigint!, stop int!, lap int, time string, "
                 "duration string, milliseconds int",
    "qualifying": "qualifyId bigint!, raceId bigint!, driverId bigint!, constructorId bigint!, "
                  "number int!, position int, q1 string, q2 string, q3 string",
    "races": "raceId bigint!, year int!, round int!, circuitId bigint!, name string!, "
             "date string!, time string, url string, fp1_date date, fp1_time string, "
             "fp2_date date, fp2_time string, fp3_date date, fp3_time string, "
             "quali_date date, quali_time string, sprint_date date, sprint_time string",
    "results": "resultId bigint!, raceId bigint!, driverId bigint!, constructorId bigint!, "
               "number int, grid int!, position int, positionText string!, "
               "positionOrder int!, points float!, laps int!, time string, milliseconds int, "
               "fastestLap int, rank int, fastestLapTime string, fastestLapSpeed string, "
               "statusId bigint!",
    "sprint_results": "sprintResultId bigint!, raceId bigint!, driverId bigint!, "
                      "constructorId bigint!, number int, grid int!, position int, "
                      "positionText string!, positionOrder int!, points float!, laps int!, "
                      "time string, milliseconds int, fastestLap int, fastestLapTime string, "
                      "statusId bigint!",
    "status_codes": "statusId bigint!, status string!",
}

# Stored table name of a dataset where it differs from the dataset name.
TABLE_NAMES = {"status": "status_codes"}

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "float": T.FloatType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def declared_fields(dataset: str) -> list[tuple[str, str, bool]]:
    """(column, type name, declared nullable) for every declared column."""
    fields = []
    for part in DECLARED_COLUMNS[dataset].split(","):
        name, type_name = part.split()
        required = type_name.endswith("!")
        fields.append((name, type_name.rstrip("!"), not required))
    return fields


def declared_schema(dataset: str) -> T.StructType:
    """The StructType a landing CSV file of ``dataset`` is read with."""
    return T.StructType([
        T.StructField(name, _TYPES[type_name], nullable)
        for name, type_name, nullable in declared_fields(dataset)
    ])


def required_columns(dataset: str) -> list[str]:
    """Columns declared non-nullable, in declared order."""
    return [name for name, _, nullable in declared_fields(dataset) if not nullable]


def table_path(tables_dir: str, table: str) -> str:
    """Path of a stored Parquet table below ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one stored table (for example a bronze table) from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, table))
