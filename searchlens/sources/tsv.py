"""Tab-separated text files without header, quoting or escaping.

Each row becomes one line: the columns in order, joined by tabs, NULL as an
empty field and timestamps as ``yyyy-MM-dd HH:mm:ss``.  Reading applies a
declared schema by position; an empty field reads back as NULL.  Values
must not contain tabs or line feeds, as in the original log format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from searchlens.functions.parse import field, fields, format_time, parse_time

LINE_SEPARATOR = "\n"


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, TimestampNTZType | TimestampType):
        text = format_time(name)
    else:
        text = F.col(name).cast("string")
    return F.coalesce(text, F.lit(""))


def tsv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` string per row, fields joined by tabs."""
    return df.select(F.concat_ws("\t", *[_as_text(df, c) for c in df.columns]).alias("value"))


def write_tsv(df: DataFrame, path: str, order_by: list[Column | str] | None = None,
              single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` as tab-separated part files under ``path``.

    With ``single_file`` all rows go to one file, in ``order_by`` order.  Use
    it only for bounded results such as a top-k list.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    tsv_lines(out).write.mode(mode).option("lineSep", LINE_SEPARATOR).text(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str,
             line_number: str | None = None) -> DataFrame:
    """Read tab-separated files with a declared schema, fields by position.

    Empty or missing fields become NULL, and fields that do not parse as the
    declared type become NULL too.  With ``line_number`` set, a 1-based line
    number column of that name is added first; it follows the file order, so
    use it on a single ordered file.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    lines = spark.read.option("lineSep", LINE_SEPARATOR).text(path)
    parts = fields("value")
    columns = []
    for i, f in enumerate(schema.fields, start=1):
        raw = field(parts, i)
        if isinstance(f.dataType, TimestampNTZType | TimestampType):
            value = parse_time(raw).cast(f.dataType)
        elif f.dataType.simpleString() == "string":
            value = raw
        else:
            value = raw.try_cast(f.dataType.simpleString())
        columns.append(value.alias(f.name))
    if line_number:
        # File order: by file, by byte offset of the split, then by position
        # inside the split.  Meant for one bounded, ordered file (a top-k list).
        order = Window.orderBy(F.input_file_name(), F.input_file_block_start(),
                               F.monotonically_increasing_id())
        return lines.select(F.row_number().over(order).cast("int").alias(line_number), *columns)
    return lines.select(*columns)
