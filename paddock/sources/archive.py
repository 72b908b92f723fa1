"""The archive's tables, read from a folder of Parquet files.

Each accessor returns a lazy DataFrame with the archive's columns under the names the
analyses use: ``races.name`` becomes ``race_name``, ``constructors.name`` becomes
``constructor_name``, and the timing feeds' ``milliseconds`` become ``lap_ms`` and ``stop_ms``,
so no join produces clashing names. Columns are selected, not read wholesale, and Catalyst
prunes whatever an analysis does not use down to the Parquet ``ReadSchema``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import display_name

# Table name -> declared column types, as the archive stores them.
TABLES: dict[str, list[tuple[str, str]]] = {
    "circuits": [("circuit_id", "bigint"), ("circuit_ref", "string"), ("name", "string"),
                 ("location", "string"), ("country", "string"), ("lat", "double"),
                 ("lng", "double"), ("alt", "int"), ("url", "string")],
    "finish_status": [("status_id", "bigint"), ("status", "string")],
    "constructors": [("constructor_id", "bigint"), ("constructor_ref", "string"),
                     ("name", "string"), ("nationality", "string"), ("url", "string")],
    "team_colors": [("constructor_id", "bigint"), ("name", "string"), ("color", "string")],
    "drivers": [("driver_id", "bigint"), ("driver_ref", "string"), ("number", "int"),
                ("code", "string"), ("forename", "string"), ("surname", "string"),
                ("dob", "date"), ("nationality", "string"), ("url", "string")],
    "races": [("race_id", "bigint"), ("year", "int"), ("round", "int"), ("circuit_id", "bigint"),
              ("name", "string"), ("date", "date"), ("time", "string"), ("url", "string")],
    "results": [("result_id", "bigint"), ("race_id", "bigint"), ("driver_id", "bigint"),
                ("constructor_id", "bigint"), ("number", "int"), ("grid", "int"),
                ("position", "int"), ("position_text", "string"), ("position_order", "int"),
                ("points", "double"), ("laps", "int"), ("time", "string"),
                ("milliseconds", "bigint"), ("fastest_lap", "int"), ("rank", "int"),
                ("fastest_lap_time", "string"), ("fastest_lap_speed", "string"),
                ("status_id", "bigint")],
    "constructor_results": [("constructor_results_id", "bigint"), ("race_id", "bigint"),
                            ("constructor_id", "bigint"), ("points", "double"),
                            ("status", "string")],
    "qualifying": [("qualify_id", "bigint"), ("race_id", "bigint"), ("driver_id", "bigint"),
                   ("constructor_id", "bigint"), ("number", "int"), ("position", "int"),
                   ("q1", "string"), ("q2", "string"), ("q3", "string")],
    "lap_times": [("race_id", "bigint"), ("driver_id", "bigint"), ("lap", "int"),
                  ("position", "int"), ("time", "string"), ("milliseconds", "bigint"),
                  ("received_at", "timestamp_ntz")],
    "pit_stops": [("race_id", "bigint"), ("driver_id", "bigint"), ("stop", "int"),
                  ("lap", "int"), ("time", "string"), ("duration", "string"),
                  ("milliseconds", "bigint"), ("received_at", "timestamp_ntz")],
}


def ddl(table: str) -> str:
    """The declared schema of a table as a DDL string."""
    return ", ".join(f"{name} {kind}" for name, kind in TABLES[table])


@dataclass
class Archive:
    """Lazy access to the archive's tables.

    Build it from a folder with :meth:`from_folder`, or from DataFrames already in hand
    (tests, streams, freshly ingested tables) with :meth:`from_frames`.
    """

    raw: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Archive":
        folder = folder.rstrip("/")
        return cls({name: _LazyTable(spark, f"{folder}/{name}.parquet", name) for name in TABLES})

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> "Archive":
        return cls(dict(frames))

    def table(self, name: str) -> DataFrame:
        """A raw table with its stored column names."""
        value = self.raw[name]
        if isinstance(value, _LazyTable):
            value = value.load()
            self.raw[name] = value
        return value

    def with_table(self, name: str, frame: DataFrame) -> "Archive":
        """A copy of the archive with one table replaced."""
        raw = dict(self.raw)
        raw[name] = frame
        return Archive(raw)

    # Canonical views of each table -------------------------------------------------------
    def races(self) -> DataFrame:
        r = self.table("races")
        return r.select("race_id", "year", "round", "circuit_id",
                        F.col("name").alias("race_name"), "date")

    def drivers(self) -> DataFrame:
        d = self.table("drivers")
        return d.select("driver_id", "forename", "surname",
                        display_name("forename", "surname").alias("driver_name"))

    def constructors(self) -> DataFrame:
        c = self.table("constructors")
        return c.select("constructor_id", F.col("name").alias("constructor_name"))

    def team_colors(self) -> DataFrame:
        """Colour per team id (``constructor_id``, ``color``)."""
        return self.table("team_colors").select("constructor_id", "color")

    def team_colors_by_name(self) -> DataFrame:
        """Colour rows keyed by the colour list's own team name (``team_name``, ``color``)."""
        return self.table("team_colors").select(F.col("name").alias("team_name"), "color")

    def results(self) -> DataFrame:
        return self.table("results").select(
            "result_id", "race_id", "driver_id", "constructor_id", "grid", "position", "points")

    def constructor_results(self) -> DataFrame:
        return self.table("constructor_results").select(
            "constructor_results_id", "race_id", "constructor_id", "points")

    def lap_feed(self) -> DataFrame:
        """The lap timing feed, every delivered row."""
        return self.table("lap_times").select(
            "race_id", "driver_id", "lap", "position",
            F.col("milliseconds").alias("lap_ms"), "received_at")

    def pit_feed(self) -> DataFrame:
        """The pit-stop feed, every delivered row."""
        return self.table("pit_stops").select(
            "race_id", "driver_id", "stop", "lap", "time", "duration",
            F.col("milliseconds").alias("stop_ms"), "received_at")


class _LazyTable:
    """A Parquet table read on first use with its declared schema.

    Unused tables cost nothing, and no file footer is read on the driver to infer a schema;
    columns a file lacks read as null and extra columns are ignored.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.spark = spark
        self.path = path
        self.name = name

    def load(self) -> DataFrame:
        return self.spark.read.schema(ddl(self.name)).parquet(self.path)
