"""Raw search-log text: reading delivered files and parsing their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.functions.parse import (
    field,
    fields,
    is_blank,
    is_header,
    parse_time,
    parse_whole,
    parsed_log_columns,
    strip_carriage_return,
)

# Parse problems of a raw line, in the order they are tested; the first that
# applies names the line.  ``ok`` means none applies.
LINE_ISSUES = ["blank", "header", "short", "bad_time", "bad_rank", "extra_fields", "ok"]


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered log files (plain or gzip text) as ``file_name, line_no, line``.

    Line numbers are 1-based positions within each file.  Lines are split at
    ``\\n`` only, so a stray carriage return stays in the line and is removed
    by :func:`parse_log_lines`.

    A large plain-text file is read as several splits, and Spark does not
    order splits by their place in the file, so each line is keyed by its
    file, the byte offset of its split and its position inside the split.
    Lines are numbered inside each split, and each split's first number comes
    from a running total over the per-split line counts: a table with one row
    per split.  No task ever holds a whole file.  (Gzip files cannot be split,
    so each is one split anyway.)
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
                  .select(F.input_file_name().alias("file_name"),
                          F.input_file_block_start().alias("_block"),
                          F.monotonically_increasing_id().alias("_pos"),
                          F.col("value").alias("line")))
    in_block = Window.partitionBy("file_name", "_block").orderBy("_pos")
    counts = lines.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("file_name", "_block",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (lines.join(offsets, ["file_name", "_block"])
                 .withColumn("line_no", (F.col("_offset") + F.row_number().over(in_block)).cast("bigint"))
                 .select("file_name", "line_no", "line"))


def drop_header(lines: DataFrame, column: str = "line") -> DataFrame:
    """Remove every header line (first tab field ``AnonID``), wherever it occurs.

    Concatenated deliveries keep one header per file, so headers can appear
    in the middle of the data.
    """
    return lines.where(~is_header(strip_carriage_return(column)))


def read_search_log(spark: SparkSession, path: str) -> DataFrame:
    """Read raw tab-separated log files (plain or gzip) as the typed search log.

    Header and blank lines are dropped; unreadable fields become NULL and
    the row stays.  Quotes are ordinary characters.  Lines are parsed where they are
    read: one scan and no shuffle.
    """
    return parse_log_lines(spark.read.schema("line string").option("lineSep", "\n").text(path))


def parse_log_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed search rows from raw lines, dropping header and blank lines.

    One trailing carriage return is removed first.  Every other line gives one
    row, repeated lines included; unreadable fields become NULL.  Columns in
    ``keep`` (for example ``file_name, line_no``) are carried along in front.
    """
    keep = keep or []
    text = strip_carriage_return("line")
    return (lines.select(*keep, text.alias("_line"))
                 .where(~is_blank("_line") & ~is_header("_line"))
                 .select(*keep, *parsed_log_columns("_line")))


def line_issue(line_column: str = "line") -> F.Column:
    """The first parse problem of a raw line, or ``ok``."""
    text = strip_carriage_return(line_column)
    parts = fields(text)
    time_text = field(parts, 3)
    rank_text = field(parts, 4)
    return (F.when(is_blank(text), "blank")
             .when(is_header(text), "header")
             .when(F.size(parts) < 3, "short")
             .when(time_text.isNull() | parse_time(time_text).isNull(), "bad_time")
             .when(rank_text.isNotNull() & parse_whole(rank_text, "int").isNull(), "bad_rank")
             .when(F.size(parts) > 5, "extra_fields")
             .otherwise("ok"))
