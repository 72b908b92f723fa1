"""Releases of the whole archive: nine checked tables that become readable together.

A load writes every table's accepted rows under a folder of its own and, only when all are written
and counted, one record that publishes them. Readers follow the newest record, so they see either
all tables of a load or none, and a load that fails leaves the release before it in place. Nothing
written earlier is changed or removed.

References are checked against rows that were themselves accepted: a race without a year is
rejected, and so are its entries, team points, qualifying rows, laps and stops.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.latest import latest_by_key
from paddock.sources.archive import Archive
from paddock.sources.ingest import CHECKS, Ingested

# Referenced tables come before those that refer to them.
REFERENCES = ["races", "drivers", "constructors", "team_colors"]
ENTRIES = ["results", "constructor_results", "qualifying"]
FEEDS = {"lap_times": "lap", "pit_stops": "stop"}

REPORT = "table_name string, rows_read long, accepted long, superseded long, rejected long"
_RECORD = f"number long, release string, {REPORT}"


def check_feed(a: Archive, table: str) -> Ingested:
    """The latest arrival of each lap or stop whose race and driver exist, and the rows without.

    Earlier arrivals and copies are in neither part.
    """
    feed = a.lap_feed() if table == "lap_times" else a.pit_feed()
    known = feed
    for key, source in (("race_id", "races"), ("driver_id", "drivers")):
        ids = a.table(source).select(key).distinct().withColumn(f"_{source}", F.lit(True))
        known = known.join(ids, key, "left")
    reason = F.concat_ws("; ", F.when(F.col("_races").isNull(), "unknown race"),
                         F.when(F.col("_drivers").isNull(), "unknown driver"))
    accepted = latest_by_key(known.where(reason == ""), ["race_id", "driver_id", FEEDS[table]],
                             "received_at", feed.columns)
    return Ingested(accepted, known.where(reason != "").select(*feed.columns,
                                                               reason.alias("reason")))


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Every published release's report; empty before the first load."""
    try:
        return spark.read.schema(_RECORD).parquet(f"{path}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _RECORD)


def _newest(records: DataFrame) -> tuple[int, str | None]:
    newest = records.agg(F.max(F.struct("number", "release"))).first()[0]
    return tuple(newest) if newest else (0, None)


def load_archive(a: Archive, path: str) -> DataFrame:
    """Check and write all nine tables, publish them as one release and return its report.

    The report has a row per table. Every row read is accepted, rejected, or, in the two timing
    feeds, superseded by a later arrival or a copy. Rejected rows are kept as JSON with their
    reasons in the release's ``rejected`` folder.
    """
    spark = a.table("races").sparkSession
    path, release = path.rstrip("/"), uuid.uuid4().hex
    folder = f"{path}/release={release}"
    report = []
    for table in [*REFERENCES, *ENTRIES, *FEEDS]:
        checked = check_feed(a, table) if table in FEEDS else CHECKS[table](a)
        rejects = f"{folder}/rejected/table_name={table}"
        raw = [c for c in checked.quarantine.columns if c != "reason"]
        checked.accepted.write.parquet(f"{folder}/{table}")
        checked.quarantine.select("reason", F.to_json(F.struct(*raw)).alias("row")).write.parquet(
            rejects)
        accepted = spark.read.schema(checked.accepted.schema).parquet(f"{folder}/{table}")
        read, kept, rejected = (a.table(table).count(), accepted.count(),
                                spark.read.schema("reason string").parquet(rejects).count())
        superseded = read - kept - rejected
        if superseded < 0 or superseded and table not in FEEDS:
            raise RuntimeError(f"{table} changed while it was being loaded")
        report.append((table, read, kept, superseded, rejected))
        if table in REFERENCES:
            a = a.with_table(table, accepted)
    number = _newest(_records(spark, path))[0] + 1
    # One file, which appears whole or not at all.
    spark.createDataFrame([(number, release, *row) for row in report], _RECORD).coalesce(1) \
        .write.mode("append").parquet(f"{path}/published")
    return release_report(spark, path)


def release_report(spark: SparkSession, path: str) -> DataFrame:
    """What became of every row in the current release, a row per table."""
    records = _records(spark, path)
    return records.where(F.col("release") == _newest(records)[1]).drop("number", "release")


def current_release(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The nine tables of the newest published release, and its ``rejected`` rows.

    The tables stay those of one release, whatever is loaded later. Before the first load there
    are none.
    """
    release = _newest(_records(spark, path))[1]
    if release is None:
        return {}
    return {table: spark.read.parquet(f"{path.rstrip('/')}/release={release}/{table}")
            for table in [*REFERENCES, *ENTRIES, *FEEDS, "rejected"]}


# Reference SQL (DuckDB) for the report.
def _accepted(table: str, key: str, rule: str = "true") -> str:
    return (f"ok_{table} AS (SELECT * FROM {table} t WHERE {rule} AND {key} IN (SELECT {key} "
            f"FROM {table} GROUP BY {key} HAVING count(*) = 1))")


def _refers(*tables: str) -> str:
    keys = {"races": "race_id", "drivers": "driver_id", "constructors": "constructor_id"}
    return " AND ".join(f"t.{keys[x]} IN (SELECT {keys[x]} FROM ok_{x})" for x in tables)


def _feed_report(table: str, key: str) -> str:
    return f"""SELECT '{table}', count(*), count(DISTINCT place), count(place) - count(DISTINCT place),
  count(*) - count(place)
FROM (SELECT CASE WHEN {_refers("races", "drivers")} THEN concat_ws(' ', race_id, driver_id,
        coalesce({key}, -1)) END AS place FROM {table} t) x"""


_TABLES = {
    "races": _accepted("races", "race_id", "year IS NOT NULL"),
    "drivers": _accepted("drivers", "driver_id"),
    "constructors": _accepted("constructors", "constructor_id"),
    "team_colors": _accepted("team_colors", "constructor_id",
                             "regexp_matches(color, '^#[0-9A-Fa-f]{6}$')"),
    "results": _accepted("results", "result_id", _refers("races", "drivers", "constructors")),
    "constructor_results": _accepted("constructor_results", "constructor_results_id",
                                     _refers("races", "constructors")),
    "qualifying": _accepted("qualifying", "qualify_id",
                            _refers("races", "drivers", "constructors")),
}
LOAD_ARCHIVE_SQL = f"WITH {', '.join(_TABLES.values())}\n" + "\nUNION ALL ".join([
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, (SELECT count(*) FROM ok_{t}) AS accepted, "
    f"0 AS superseded, count(*) - (SELECT count(*) FROM ok_{t}) AS rejected FROM {t}"
    for t in _TABLES] + [_feed_report(t, key) for t, key in FEEDS.items()])
