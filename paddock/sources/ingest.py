"""Typed ingestion of the raw archive tables with a quarantine for rejected rows.

Each loader checks the rows of one table, writes the accepted rows as the typed table and the
rejected rows, with their reasons, as its quarantine, and returns the accepted table read
back. Accepted plus quarantined rows always equal the input rows. Checks:

* the first column is present and unique (every row of a repeated id is rejected);
* references (race, driver, team) match a row of the referenced table;
* table-specific rules (a race needs a year, a colour must be ``#RRGGBB``).

Uniqueness is a map-side combined count per id joined back to the rows, so even an id
repeated by a large share of a delivery never gathers its rows in one task (rows without an
id skip the count altogether). Each reference check is a left join to that table's distinct
ids, which the planner broadcasts when the reference's measured size is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import display_name, position_label, session_time_ms
from paddock.sources.archive import Archive

COLOUR_PATTERN = r"^#[0-9A-Fa-f]{6}\z"


@dataclass
class Ingested:
    accepted: DataFrame
    quarantine: DataFrame


def _check(df: DataFrame, key: str, rules: list[tuple[Column, str]],
           references: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """``df`` with a ``reasons`` array: empty for accepted rows."""
    copies = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("_copies")))
    out = df.join(copies, key, "left")
    checks = [(F.col(key).isNull(), f"missing {key}"),
              (F.col(key).isNotNull() & (F.col("_copies") > 1), f"repeated {key}")]
    checks += rules
    for i, (ref_key, ref, reason) in enumerate(references):
        flag = f"_ref{i}"
        ids = ref.select(F.col(ref_key).alias(ref_key)).distinct().withColumn(flag, F.lit(True))
        out = out.join(ids, ref_key, "left")
        checks.append((F.col(flag).isNull(), reason))
    reasons = F.filter(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in checks]),
                       lambda r: r.isNotNull())
    return out.withColumn("reasons", reasons)


def _split(checked: DataFrame, columns: list) -> Ingested:
    ok = F.size("reasons") == 0
    accepted = checked.where(ok).select(*columns)
    raw_cols = [c for c in checked.columns if not c.startswith("_") and c != "reasons"]
    quarantine = checked.where(~ok).select(*raw_cols, F.array_join("reasons", "; ")
                                           .alias("reason"))
    return Ingested(accepted, quarantine)


def check_drivers(a: Archive) -> Ingested:
    d = a.table("drivers")
    checked = _check(d, "driver_id", [], [])
    return _split(checked, ["driver_id", display_name().alias("driver_name"), "forename",
                            "surname", "dob", "nationality"])


def check_races(a: Archive) -> Ingested:
    r = a.table("races")
    checked = _check(r, "race_id", [(F.col("year").isNull(), "missing year")], [])
    return _split(checked, ["race_id", "year", "round", "circuit_id",
                            F.col("name").alias("race_name"), "date"])


def check_constructors(a: Archive) -> Ingested:
    checked = _check(a.table("constructors"), "constructor_id", [], [])
    return _split(checked, ["constructor_id", F.col("name").alias("constructor_name"),
                            "nationality"])


def check_team_colors(a: Archive) -> Ingested:
    bad = ~F.coalesce(F.col("color").rlike(COLOUR_PATTERN), F.lit(False))
    checked = _check(a.table("team_colors"), "constructor_id", [(bad, "malformed colour")], [])
    return _split(checked, ["constructor_id", F.col("name").alias("constructor_name"), "color"])


def check_results(a: Archive) -> Ingested:
    refs = [("race_id", a.table("races"), "unknown race"),
            ("driver_id", a.table("drivers"), "unknown driver"),
            ("constructor_id", a.table("constructors"), "unknown team")]
    checked = _check(a.table("results"), "result_id", [], refs)
    return _split(checked, ["result_id", "race_id", "driver_id", "constructor_id", "grid",
                            "position", position_label().alias("position_label"), "points",
                            "laps", "status_id", "milliseconds"])


def check_constructor_results(a: Archive) -> Ingested:
    refs = [("race_id", a.table("races"), "unknown race"),
            ("constructor_id", a.table("constructors"), "unknown team")]
    checked = _check(a.table("constructor_results"), "constructor_results_id", [], refs)
    return _split(checked, ["constructor_results_id", "race_id", "constructor_id", "points",
                            "status"])


def check_qualifying(a: Archive) -> Ingested:
    refs = [("race_id", a.table("races"), "unknown race"),
            ("driver_id", a.table("drivers"), "unknown driver"),
            ("constructor_id", a.table("constructors"), "unknown team")]
    checked = _check(a.table("qualifying"), "qualify_id", [], refs)
    return _split(checked, ["qualify_id", "race_id", "driver_id", "constructor_id", "position",
                            session_time_ms("q1").alias("q1_ms"),
                            session_time_ms("q2").alias("q2_ms"),
                            session_time_ms("q3").alias("q3_ms")])


CHECKS = {
    "drivers": check_drivers,
    "races": check_races,
    "constructors": check_constructors,
    "team_colors": check_team_colors,
    "results": check_results,
    "constructor_results": check_constructor_results,
    "qualifying": check_qualifying,
}


def ingest(a: Archive, table: str, out: str) -> DataFrame:
    """Write ``table``'s accepted rows to ``out/<table>`` and rejects to ``out/<table>_quarantine``.

    Returns the accepted table read back from storage.
    """
    result = CHECKS[table](a)
    result.accepted.write.mode("errorifexists").parquet(f"{out}/{table}")
    result.quarantine.write.mode("errorifexists").parquet(f"{out}/{table}_quarantine")
    return result.accepted.sparkSession.read.parquet(f"{out}/{table}")


# Reference SQL (DuckDB) for the accepted rows.
def _unique(table: str, key: str) -> str:
    return f"{key} IS NOT NULL AND (SELECT count(*) FROM {table} x WHERE x.{key} = t.{key}) = 1"


def _exists(table: str, key: str) -> str:
    return f"EXISTS (SELECT 1 FROM {table} x WHERE x.{key} = t.{key})"


def _qms(col: str) -> str:
    pattern = r"^(\d+):(\d{2})\.(\d{3})$"
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({t}, '{pattern}') THEN "
            f"CAST(regexp_extract({t}, '{pattern}', 1) AS BIGINT) * 60000 + "
            f"CAST(regexp_extract({t}, '{pattern}', 2) AS BIGINT) * 1000 + "
            f"CAST(regexp_extract({t}, '{pattern}', 3) AS BIGINT) END")


INGEST_DRIVERS_SQL = f"""SELECT driver_id, forename || ' ' || surname AS driver_name, forename, surname,
  dob, nationality FROM drivers t WHERE {_unique('drivers', 'driver_id')}"""

INGEST_RACES_SQL = f"""SELECT race_id, year, round, circuit_id, name AS race_name, date FROM races t
WHERE year IS NOT NULL AND {_unique('races', 'race_id')}"""

INGEST_CONSTRUCTORS_SQL = f"""SELECT constructor_id, name AS constructor_name, nationality
FROM constructors t WHERE {_unique('constructors', 'constructor_id')}"""

INGEST_TEAM_COLORS_SQL = f"""SELECT constructor_id, name AS constructor_name, color FROM team_colors t
WHERE {_unique('team_colors', 'constructor_id')} AND regexp_matches(color, '{COLOUR_PATTERN}')"""

INGEST_RESULTS_SQL = f"""SELECT result_id, race_id, driver_id, constructor_id, grid, position,
  coalesce(CAST(position AS VARCHAR), 'DNF') AS position_label, points, laps, status_id, milliseconds
FROM results t WHERE {_unique('results', 'result_id')} AND {_exists('races', 'race_id')}
  AND {_exists('drivers', 'driver_id')} AND {_exists('constructors', 'constructor_id')}"""

INGEST_CONSTRUCTOR_RESULTS_SQL = f"""SELECT constructor_results_id, race_id, constructor_id, points, status
FROM constructor_results t WHERE {_unique('constructor_results', 'constructor_results_id')}
  AND {_exists('races', 'race_id')} AND {_exists('constructors', 'constructor_id')}"""

INGEST_QUALIFYING_SQL = f"""SELECT qualify_id, race_id, driver_id, constructor_id, position,
  {_qms('q1')} AS q1_ms, {_qms('q2')} AS q2_ms, {_qms('q3')} AS q3_ms
FROM qualifying t WHERE {_unique('qualifying', 'qualify_id')} AND {_exists('races', 'race_id')}
  AND {_exists('drivers', 'driver_id')} AND {_exists('constructors', 'constructor_id')}"""

CSV_ROUND_TRIP_RESULTS_SQL = "SELECT * FROM results"
