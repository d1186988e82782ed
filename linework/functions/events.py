"""Event times and sensor log lines.

A sensor log is CSV text whose first field is the event time:

    TIMESTAMP,LATITUDE,LONGITUDE,FREEWAY_ID,FREEWAY_DIR,LANE,SPEED
    2026-03-04 07:12:09,33.407244,-110.262133,361,N,6,59.8

Event times are ``year-month-day hour:minute:second`` with fields that may
be unpadded (``2026-3-4 7:5:9``), read as wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions.text import strip_trailing_cr

# Header line of a sensor log file.
SENSOR_HEADER = "TIMESTAMP,LATITUDE,LONGITUDE,FREEWAY_ID,FREEWAY_DIR,LANE,SPEED"

# Driving directions a reading may carry.
DIRECTIONS = ["N", "S", "E", "W"]

_TIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"


def parse_event_time(text: Column) -> Column:
    """``y-M-d H:m:s`` text as ``timestamp_ntz``; NULL when it does not read so
    (slashes, missing fields, impossible dates such as 2026-02-30).

    The shape is checked with a regular expression; the value comes from
    Spark's own string-to-timestamp cast, which accepts one- or two-digit
    fields and yields NULL (``try_cast``) for dates that do not exist.
    """
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def first_field(line: Column, sep: str = ",") -> Column:
    """Text before the first separator (the whole line when there is none)."""
    return F.substring_index(line, sep, 1)


def leading_event_time(line: Column) -> Column:
    """The event time in a line's first comma-separated field, or NULL."""
    return parse_event_time(first_field(strip_trailing_cr(line)))


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def _integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


READING_FIELDS = ["event_time", "latitude", "longitude", "freeway_id", "direction", "lane", "speed"]

_INT_FIELD = r"[+-]?[0-9]+"
_DEC_FIELD = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_TIME_FIELD = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
# A whole valid line: time, latitude, longitude, freeway, direction, lane, speed.
_LINE_PATTERN = (
    f"^{_TIME_FIELD},{_DEC_FIELD},{_DEC_FIELD},{_INT_FIELD},[NSEW],{_INT_FIELD},{_DEC_FIELD}\\z"
)


def _part(text: Column, i: int) -> Column:
    # Field i (1-based) of a line known to have seven fields: a string scan,
    # no array is built.
    if i == 1:
        return F.substring_index(text, ",", 1)
    return F.substring_index(F.substring_index(text, ",", i), ",", -1)


def sensor_line_is_valid(line: Column) -> Column:
    """True when a sensor line (one trailing CR removed) is a valid reading.

    One regular expression checks the shape of all seven fields; the date
    must exist, freeway and lane must fit an int and speed must be >= 0.
    """
    text = strip_trailing_cr(line)
    valid = (
        text.rlike(_LINE_PATTERN)
        & _part(text, 1).try_cast("timestamp_ntz").isNotNull()
        & _part(text, 4).try_cast("int").isNotNull()
        & _part(text, 6).try_cast("int").isNotNull()
        & (_part(text, 7).try_cast("double") >= 0)
    )
    # only a number of more than 300 digits can be beyond a double
    finite = reduce(and_, (F.abs(_part(text, i).try_cast("double")) < float("inf") for i in (2, 3, 7)))
    valid = valid & ((F.length(text) <= 300) | finite)
    return F.coalesce(valid, F.lit(False))


def typed_reading_columns(line: Column) -> dict[str, Column]:
    """The seven typed fields of a line already known to be valid."""
    text = strip_trailing_cr(line)
    return {
        "event_time": _part(text, 1).try_cast("timestamp_ntz"),
        "latitude": _part(text, 2).cast("double"),
        "longitude": _part(text, 3).cast("double"),
        "freeway_id": _part(text, 4).cast("int"),
        "direction": _part(text, 5),
        "lane": _part(text, 6).cast("int"),
        "speed": _part(text, 7).cast("double"),
    }


def sensor_reject_reason(line: Column) -> Column:
    """Why a sensor line is not a valid reading (NULL when it is valid)."""
    text = strip_trailing_cr(line)
    n = F.size(F.split(text, ",", -1))

    def field(i: int) -> Column:
        return F.split_part(text, F.lit(","), F.lit(i))

    return (
        F.when(sensor_line_is_valid(line), F.lit(None).cast("string"))
        .when(text.isNull() | (text == ""), F.lit("empty line"))
        .when(n != 7, F.concat(F.lit("expected 7 fields, found "), n.cast("string")))
        .when(parse_event_time(field(1)).isNull(), F.lit("unreadable time"))
        .when(_decimal(field(2)).isNull(), F.lit("bad latitude"))
        .when(_decimal(field(3)).isNull(), F.lit("bad longitude"))
        .when(_integer(field(4)).isNull(), F.lit("bad freeway id"))
        .when(~field(5).isin(*DIRECTIONS), F.lit("bad direction"))
        .when(_integer(field(6)).isNull(), F.lit("bad lane"))
        .when(_decimal(field(7)).isNull(), F.lit("bad speed"))
        .otherwise(F.lit("negative speed"))
    )


def sensor_readings(df: DataFrame, line: str = "line") -> DataFrame:
    """Keep valid sensor lines and add their seven typed fields.

    The filter is one cheap predicate; the fields are typed after it, so
    rejected lines cost only the check.
    """
    return df.where(sensor_line_is_valid(F.col(line))).withColumns(typed_reading_columns(F.col(line)))


def sensor_rejects(df: DataFrame, line: str = "line") -> DataFrame:
    """Keep invalid sensor lines and add the ``reason`` they fail."""
    return df.where(~sensor_line_is_valid(F.col(line))).withColumn(
        "reason", sensor_reject_reason(F.col(line))
    )
