"""Column builders for bank notes: flags, note type, dates, label sets and tokens.

Each function returns a native Spark ``Column`` so that whole jobs stay inside
generated JVM code; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Creation times at or before this text count as too old to type (compared as text).
NOTE_TYPE_CUTOFF = "2018-09-27"

#: Creation times must be exactly one of these two forms.
_CREATED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?\z"


def null_to_false(flag: Column) -> Column:
    """A nullable flag with null read as false."""
    return F.coalesce(flag, F.lit(False))


def valid_created(created: Column) -> Column:
    """True when a creation time is ``yyyy-MM-dd HH:mm:ss[.SSS]`` with a real date and time."""
    return (created.isNotNull()
            & created.rlike(_CREATED_PATTERN)
            & F.try_to_timestamp(F.substring(created, 1, 19),
                                 F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull())


def note_type(status: Column, suggested: Column, community: Column, created: Column,
              cutoff: str = NOTE_TYPE_CUTOFF) -> Column:
    """``Target``, ``NonTarget`` or ``Unknown``; the first matching rule wins.

    A community suggestion makes a note a target whatever its date; notes
    created at or before the cutoff (compared as text, so the bare cutoff day is
    old but any time on it is not) are ``Unknown``; a manual allocation shown no
    ledger suggestion (the flag false, not null) is a target; the rest are not.
    """
    return (F.when(community.eqNullSafe(True), F.lit("Target"))
            .when(F.coalesce(created <= F.lit(cutoff), F.lit(True)), F.lit("Unknown"))
            .when((status == "manual") & suggested.eqNullSafe(False), F.lit("Target"))
            .otherwise(F.lit("NonTarget")))


def created_date_text(created: Column) -> Column:
    """The creation date as ``yyyy-MM-dd`` text: the first ten characters."""
    return F.substring(created, 1, 10)


def created_month(created: Column) -> Column:
    """The creation month as ``yyyy-MM`` text: the first seven characters."""
    return F.substring(created, 1, 7)


def created_year(created: Column) -> Column:
    return F.substring(created, 1, 4)


def created_month_number(created: Column) -> Column:
    """The two-digit month, leading zero kept."""
    return F.substring(created, 6, 2)


def month_first_day(month_text: Column) -> Column:
    """First day of a ``yyyy-MM`` month as a date."""
    return F.to_date(F.concat(month_text, F.lit("-01")))


def previous_month_end(created: Column) -> Column:
    """Last day of the month before the creation month, as ``yyyy-MM-dd`` text."""
    return F.date_format(F.date_sub(month_first_day(created_month(created)), 1), "yyyy-MM-dd")


def lookback_lower(first_day: Column, months: int) -> Column:
    """Lower bound (inclusive) of a month's lookback window.

    It is the last day of the month holding ``first_day - 30 * months`` days;
    with the default of twelve that is twelve months plus the last day of the
    month before them.
    """
    return F.last_day(F.date_sub(first_day, 30 * months))


def month_bounds(first_day: Column, months: int) -> tuple[Column, Column, Column]:
    """``(lower, mask_key, upper)`` dates of the month starting on ``first_day``."""
    return (lookback_lower(first_day, months), F.last_day(first_day),
            F.add_months(first_day, 1))


def fill_empty_set(labels: Column) -> Column:
    """A label array with null read as the empty array."""
    return F.coalesce(labels, F.array().cast("array<string>"))


def render_set(labels: Column) -> Column:
    """Render a label array as ``[a, b]`` text, ascending by code point; ``[]`` when empty."""
    return F.concat(F.lit("["), F.array_join(F.sort_array(labels), ", "), F.lit("]"))


def parse_set(text: Column) -> Column:
    """Read ``[a, b]`` text back into an array; ``[]`` gives the empty array."""
    inner = F.regexp_replace(F.regexp_replace(text, r"^\[", ""), r"\]$", "")
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(
        F.split(inner, ", "))


def note_tokens(text: Column) -> Column:
    """Tokens of a note: lower-cased (full Unicode), split on white space, empty pieces dropped.

    A null note has no tokens.
    """
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    return F.filter(pieces, lambda t: t != "")
