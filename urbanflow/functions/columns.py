"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File names carry the snapshot time as 14 digits right before the final ".json".
STAMP_PATTERN = r"([0-9]{14})\.json$"
STAMP_FORMAT = "yyyyMMddHHmmss"


def file_stamp_text(file_name: Column) -> Column:
    """The 14-digit stamp of a snapshot file name, or null when it has none."""
    return F.nullif(F.regexp_extract(file_name, STAMP_PATTERN, 1), F.lit(""))


def file_stamp(file_name: Column) -> Column:
    """The snapshot time of a file name as a zone-less timestamp, or null.

    Built field by field, so the session time zone plays no part; digits that
    form no valid time give null.  Where it is evaluated per row, prefer
    :func:`stamp_time` over a column holding :func:`file_stamp_text`, so the
    pattern is matched once per row.
    """
    return stamp_time(file_stamp_text(file_name))


def stamp_time(s: Column) -> Column:
    """A 14-digit ``yyyyMMddHHmmss`` text as a zone-less timestamp; null when invalid."""

    def part(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).cast("int")

    # Second 60 would roll over into the next minute.
    return F.when(part(13, 2) < 60, F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2)))


def occupancy_percent(occupied: Column, total: Column) -> Column:
    """``occupied / total * 100`` as a double, neither rounded nor capped.

    Null when either count is null or the total is 0.
    """
    return occupied.cast("double") / F.nullif(total, F.lit(0)).cast("double") * F.lit(100.0)


def postcode_number(postcode: Column) -> Column:
    """``'4200-072'`` -> 4200072: dashes removed, then one to nine ASCII digits as an int, else null."""
    digits = F.regexp_replace(postcode, "-", "")
    return F.when(digits.rlike("^[0-9]{1,9}$"), digits.cast("int"))


def trip_day_code(trip_id: Column) -> Column:
    """The third ``_``-separated part of a bus trip id, null with fewer parts."""
    return F.get(F.split(trip_id, "_", -1), 2)


def recode_day_type(code: Column) -> Column:
    """Whole-value recode of a bus day code: I -> U (weekday), J -> S (Saturday), K -> D (Sunday)."""
    return (
        F.when(code == "I", F.lit("U"))
        .when(code == "J", F.lit("S"))
        .when(code == "K", F.lit("D"))
        .otherwise(code)
    )


def service_key(trip_id: Column) -> Column:
    """A metro trip id with every decimal digit removed: its service id."""
    return F.regexp_replace(trip_id, "[0-9]", "")


def calendar_day_type(monday: Column, saturday: Column, sunday: Column) -> Column:
    """``U``, ``S`` and ``D`` for the flags that are 1, concatenated in that order."""
    return F.concat(
        F.when(monday == 1, F.lit("U")).otherwise(F.lit("")),
        F.when(saturday == 1, F.lit("S")).otherwise(F.lit("")),
        F.when(sunday == 1, F.lit("D")).otherwise(F.lit("")),
    )


def clock_number(clock: Column) -> Column:
    """A timetable clock ``HH:MM:SS`` read as the integer HHMMSS; null when unreadable."""
    digits = F.regexp_replace(clock, ":", "")
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint"))


def day_night(clock: Column) -> Column:
    """``day`` from 06:00:00 to 22:00:00 inclusive, else ``night``; hours past 23 do not wrap."""
    n = clock_number(clock)
    return F.when(n.isNull(), F.lit(None).cast("string")).when(
        n.between(60000, 220000), F.lit("day")
    ).otherwise(F.lit("night"))


def normalise_address(address: Column) -> Column:
    """Lower case, commas removed, white-space runs made one space, trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(address), ",", ""), r"\s+", " "))


def blank_to_null(c: Column) -> Column:
    """Null for null or empty text; other text, white space included, unchanged."""
    return F.nullif(c, F.lit(""))


def first_non_empty(*cols: Column, default: str = "") -> Column:
    """The first argument that is neither null nor ``''``, else ``default``."""
    return F.coalesce(*[blank_to_null(c) for c in cols], F.lit(default))


def integer_text(text: Column) -> Column:
    """Base-10 digit text as a bigint, null when empty, signed or not digits only."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))
