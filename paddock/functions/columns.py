"""Scalar column functions, all built-in Spark expressions (whole-stage code generation)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label of a finishing position that has no number: every non-finisher, whatever the cause.
DNF = "DNF"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_name(forename="forename", surname="surname") -> Column:
    """Forename, one space, surname, untouched: no trimming, case change or normalisation.

    A missing part gives a missing name (``concat`` semantics).
    """
    return F.concat(_col(forename), F.lit(" "), _col(surname))


def position_label(position="position") -> Column:
    """The finishing position as decimal text, or ``DNF`` when there is none."""
    return F.coalesce(_col(position).cast("string"), F.lit(DNF))


def integer_div(value: Column, divisor: int) -> Column:
    """Floor division of a whole number by a positive one, exact for every BIGINT."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def clock_label(ms="ms") -> Column:
    """Milliseconds as ``MM:SS.mmm`` with integer arithmetic.

    Minutes are zero-padded to two digits and never wrap at an hour: 3,723,004 ms is
    ``62:03.004``. A missing duration gives a missing label.
    """
    m = _col(ms).cast("bigint")
    text = F.format_string("%02d:%02d.%03d", integer_div(m, 60000),
                           F.pmod(integer_div(m, 1000), F.lit(60)), F.pmod(m, F.lit(1000)))
    return F.when(m.isNotNull(), text)


def session_time_ms(text) -> Column:
    """A qualifying session time ``M:SS.mmm`` (one or more minute digits) in milliseconds.

    Surrounding white space is ignored; anything else (missing, empty, malformed, too long for a BIGINT) is null.
    """
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    pattern = r"^(\d+):(\d{2})\.(\d{3})$"
    ok = t.rlike(pattern)
    minutes = F.regexp_extract(t, pattern, 1).try_cast("bigint")
    seconds = F.regexp_extract(t, pattern, 2).cast("bigint")
    millis = F.regexp_extract(t, pattern, 3).cast("bigint")
    return F.when(ok, F.try_add(F.try_multiply(minutes, F.lit(60000)), seconds * 1000 + millis))


def caption(prefix: str, name, label) -> Column:
    """``<prefix>: <name> (<label>)`` with single spaces."""
    return F.concat(F.lit(f"{prefix}: "), _col(name), F.lit(" ("), _col(label), F.lit(")"))
