r"""The archive's CSV dialect: headed, comma-separated UTF-8 with ``\N`` for missing values.

Every string is double-quoted with inner quotes doubled; numbers and the missing marker are bare.
A quoted ``"\N"`` is text. Spark's reader drops the quotes before it looks for the marker, so files
that hold one are first copied with one more backslash there, which reading takes away again.
Reading selects columns by header name, parses them as the declared types, and fails on a malformed
line instead of skipping it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.session import new_run_dir
from paddock.sources.archive import TABLES

MISSING = "\\N"
# A whole quoted field that reads like the marker. Quotes inside a field are doubled, so this never
# matches a part of one.
_QUOTED_MARKER = r'(?m)(^|,)"(\\+N)"(?=,|\r?$)'

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": MISSING,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def _write_lines(lines: DataFrame, header: Column, path: str) -> None:
    """Add the column ``value`` to the folder at ``path``, each task as a file with a header."""
    # The low 33 bits of these ids count the rows of a partition.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines.select(F.when(first, F.concat_ws("\n", header, "value")).otherwise(F.col("value"))
                 .alias("value")).write.mode("append").text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder at ``path`` in the archive's CSV dialect.

    Each task writes one file with a header of its own, so the files are as even as the partitions of
    ``df``. One more file holds only the header, which an empty table needs.
    """
    def cell(name: str, kind) -> Column:
        value = F.col(f"`{name}`")
        if isinstance(kind, StringType):
            value = _quoted(value)
        return F.coalesce(value.cast("string"), F.lit(MISSING))

    header = F.concat_ws(",", *[_quoted(F.lit(name)) for name in df.columns])
    top = df.sparkSession.range(0, 1, 1, 1).select(header.alias("value"))
    top.write.mode("errorifexists").text(path)
    _write_lines(df.select(F.concat_ws(",", *[cell(f.name, f.dataType) for f in df.schema])
                           .alias("value")), header, path)


def _marked(spark: SparkSession, path: str, line_breaks: bool) -> str:
    """``path``, or a copy where quoted markers have one more backslash if there are any."""
    lines = spark.read.text(path)
    if lines.where(F.col("value").rlike(_QUOTED_MARKER)).isEmpty():
        return path
    copy = new_run_dir(spark, "csv") + "/marked"
    marked = F.regexp_replace("value", _QUOTED_MARKER, r'$1"\\$2"').alias("value")
    if line_breaks:
        # Files stay whole, because a field may go on in the next line.
        (spark.read.text(path, wholetext=True).select(marked)
         .write.option("maxRecordsPerFile", 1).text(copy))
    else:
        header = F.lit(lines.first()["value"])
        _write_lines(lines.where(F.col("value") != header).select(marked), header, copy)
    return copy


def read_csv(spark: SparkSession, path: str, table: str, line_breaks: bool = True) -> DataFrame:
    """Read a CSV folder of ``table`` with its declared schema, picking columns by header name.

    The header is read first; the parse schema lists the file's columns in its own order with
    the declared type of each known column (extras as text). Parsing runs in FAILFAST mode, so
    a line with the wrong number of fields or a value that does not parse as its declared type
    fails the job instead of being skipped or nulled.

    Quoted fields may span lines, for which each file is read by one task. Pass ``line_breaks=False``
    for very large files whose strings hold no line breaks; Spark then splits them.
    """
    declared = dict(TABLES[table])
    given, path = path, _marked(spark, path, line_breaks)
    reader = lambda: spark.read.options(**_COMMON).option("multiLine", line_breaks)
    header = reader().option("inferSchema", "false").csv(path).columns
    missing = [name for name in declared if name not in header]
    if missing:
        raise ValueError(f"{path}: no column {', '.join(missing)} in the header")
    schema = ", ".join(f"`{name}` {declared.get(name, 'string')}" for name in header)
    raw = (reader().option("mode", "FAILFAST").option("enforceSchema", "false")
           .schema(schema).csv(path))
    if path == given:
        return raw.select(*declared)
    unmarked = lambda name: F.regexp_replace(name, r"^\\(\\+N)\z", "$1").alias(name)
    return raw.select(*[unmarked(f.name) if isinstance(f.dataType, StringType) else f.name
                        for f in raw.select(*declared).schema])


def round_trip(df: DataFrame, path: str, table: str) -> DataFrame:
    """Write ``df`` in the dialect to ``path`` and read it back typed."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, table)
