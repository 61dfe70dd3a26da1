"""Parsing raw tab-separated search-log lines into typed columns.

A raw line holds ``AnonID, Query, QueryTime, ItemRank, ClickURL`` separated by
tabs, with no quoting.  Lines without a click have three fields, or five with
the last two empty.  Parsing is positional: an empty, missing or unreadable
field becomes NULL and the row stays; fields after the fifth are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchlens.functions.text import FIELD_SEPARATOR, _col

# The text form of query times in raw log files and TSV exports.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# First field of the header line that starts every delivered log file.
HEADER_FIRST_FIELD = "AnonID"


def strip_carriage_return(line: Column | str) -> Column:
    """Remove one trailing carriage return (from files written on Windows)."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def fields(line: Column | str) -> Column:
    """All tab-separated fields of a line, empty ones included."""
    return F.split(_col(line), FIELD_SEPARATOR, -1)


def field(parts: Column, position: int) -> Column:
    """Field ``position`` (1-based) or NULL when the line is too short or it is empty."""
    return F.nullif(F.get(parts, position - 1), F.lit(""))


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one made only of white space."""
    return _col(line).rlike(r"^\s*$")


def is_header(line: Column | str) -> Column:
    """True when the first tab field is exactly ``AnonID``."""
    return F.substring_index(_col(line), FIELD_SEPARATOR, 1) == F.lit(HEADER_FIRST_FIELD)


def parse_time(text: Column | str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` string as a zone-less timestamp; NULL if invalid.

    The parser is strict and zone-free: the text must match the pattern
    exactly, and impossible dates such as ``2019-02-30`` give NULL.
    """
    value = _col(text)
    part = [F.regexp_extract(value, TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    parsed = F.try_make_timestamp_ntz(*part)
    # make_timestamp reads second 60 as the next minute and accepts year 0;
    # neither is a valid time of day or calendar year here.
    valid = value.rlike(TIME_PATTERN) & (part[0] >= 1) & (part[5] <= 59)
    return F.when(valid, parsed)


# Regular expression of LOG_TIME_FORMAT, one group per field.
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def format_time(ts: Column | str) -> Column:
    """A zone-less timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    # Via text, which no session time zone can shift; fractions of a second are cut off.
    return F.substring(_col(ts).cast("string"), 1, len(LOG_TIME_FORMAT))


def parse_whole(text: Column | str, kind: str) -> Column:
    """An optional minus sign and digits as a number of type ``kind``; NULL for anything else."""
    value = _col(text)
    return F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast(kind))


def parsed_log_columns(line: Column | str) -> list[Column]:
    """The five typed search-log columns parsed from one raw line."""
    parts = fields(line)
    return [
        parse_whole(field(parts, 1), "bigint").alias("anon_id"),
        field(parts, 2).alias("query"),
        parse_time(field(parts, 3)).alias("query_time"),
        parse_whole(field(parts, 4), "int").alias("item_rank"),
        field(parts, 5).alias("click_url"),
    ]
