"""Column expressions shared by the analyses.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.  Dates are derived from epoch seconds, which
makes every calendar value a UTC value whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The app's answer scale for "How happy are you at work today?".
VOTE_LABELS = {1: "Pretty Bad", 2: "So So", 3: "Good", 4: "Great"}

SECONDS_PER_DAY = 86400


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_from_text(c: ColumnOrName) -> Column:
    """Exactly 'true' -> true, exactly 'false' -> false, anything else -> NULL."""
    c = _col(c)
    return F.when(c == F.lit("true"), F.lit(True)).when(c == F.lit("false"), F.lit(False))


def is_valid(employee: ColumnOrName = "employee") -> Column:
    """A person id: employee numbers of 0 or below are placeholders, NULL is not a person."""
    return _col(employee) > 0


def clean_vote(company: ColumnOrName = "company", employee: ColumnOrName = "employee",
               vote: ColumnOrName = "vote") -> Column:
    """A countable vote: known company, valid voter, value on the 1..4 scale."""
    return _col(company).isNotNull() & is_valid(employee) & _col(vote).between(1, 4)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator))


def pct(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """100 * numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * _col(numerator), _col(denominator))


def utc_day(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int"))


def month_start(ts: ColumnOrName) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def quarter_start(ts: ColumnOrName) -> Column:
    """First day of the UTC calendar quarter of a timestamp."""
    return F.trunc(utc_day(ts), "quarter")


def week_start(ts: ColumnOrName) -> Column:
    """The Monday on or before the UTC date of a timestamp."""
    day = utc_day(ts)
    return F.date_sub(day, F.weekday(day))


def weekday_number(ts: ColumnOrName) -> Column:
    """UTC day of the week of a timestamp, 1 Monday to 7 Sunday."""
    return (F.weekday(utc_day(ts)) + 1).cast("int")


def whole_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole days from start to end, floored (negative when end precedes start)."""
    return F.floor((F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))) / F.lit(SECONDS_PER_DAY)).cast("bigint")


def vote_label(vote: ColumnOrName = "vote") -> Column:
    """Text label of a vote value; NULL outside the scale."""
    v = _col(vote)
    expr = None
    for value, label in VOTE_LABELS.items():
        expr = (F.when(v == value, F.lit(label)) if expr is None else expr.when(v == value, F.lit(label)))
    return expr
