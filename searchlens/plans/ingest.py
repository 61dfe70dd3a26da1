"""Jobs that turn delivered raw log lines into the typed search log.

The typed log table lives in one folder:

* ``rows/batch=<name>/``  Parquet rows; ``batch`` is ``history`` for rows
  that were already in the log, otherwise ``file-`` and the name of the
  delivered file they came from, so that no file name can mean the history
* ``loaded/``             one row per delivered file whose rows are in place

Appending a delivery skips files already recorded in ``loaded``, writes the
rows of the others with dynamic partition overwrite (one ``batch`` folder
per file, replaced as a whole when the job commits) and only then records
the files.  A rerun, or a restart after a stop at any point, therefore adds
no line twice and loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.parse import field, fields
from searchlens.functions.text import date_part
from searchlens.plans.common import store
from searchlens.session import new_output_path
from searchlens.sources.rawlog import line_issue, parse_log_lines, read_search_log
from searchlens.sources.tables import LOG_COLUMNS, log_lines, search_log

HISTORY_BATCH = "history"

PARSED_LINES_CTE = r"""
l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM log_lines),
k AS (SELECT file_name, line_no, string_split(line, chr(9)) AS p FROM l
      WHERE NOT regexp_matches(line, '^\s*$') AND split_part(line, chr(9), 1) <> 'AnonID'),
parsed AS (
  SELECT file_name, line_no,
         TRY_CAST(nullif(p[1], '') AS BIGINT) AS anon_id,
         nullif(p[2], '') AS query,
         CASE WHEN regexp_matches(p[3], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
              THEN try_strptime(p[3], '%Y-%m-%d %H:%M:%S') END AS query_time,
         TRY_CAST(nullif(p[4], '') AS INTEGER) AS item_rank,
         nullif(p[5], '') AS click_url
  FROM k)
"""


def ingest_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log lines into typed rows and write them as a typed table."""
    parsed = parse_log_lines(log_lines(spark, data_dir), keep=["file_name", "line_no"])
    return store(parsed, "ingest_log_lines")


INGEST_LOG_LINES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT * FROM parsed
"""


def ingest_log_files(spark: SparkSession, delivery: str) -> DataFrame:
    """Parse the raw log files (plain or gzip text) at ``delivery`` and write them as a typed table."""
    return store(read_search_log(spark, delivery), "ingest_log_files")


def log_line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per file and parse problem, to accept or reject a delivery."""
    return (log_lines(spark, data_dir)
            .groupBy("file_name", line_issue("line").alias("issue"))
            .agg(F.count(F.lit(1)).alias("lines")))


LOG_LINE_QUALITY_REPORT_SQL = r"""
WITH l AS (SELECT file_name, regexp_replace(line, '\r$', '') AS line FROM log_lines),
f AS (SELECT file_name, line, string_split(line, chr(9)) AS p FROM l)
SELECT file_name,
       CASE WHEN regexp_matches(line, '^\s*$') THEN 'blank'
            WHEN p[1] = 'AnonID' THEN 'header'
            WHEN len(p) < 3 THEN 'short'
            WHEN NOT regexp_matches(p[3], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                 OR try_strptime(p[3], '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
            WHEN coalesce(p[4], '') <> '' AND TRY_CAST(p[4] AS INTEGER) IS NULL THEN 'bad_rank'
            WHEN len(p) > 5 THEN 'extra_fields'
            ELSE 'ok' END AS issue,
       count(*) AS lines
FROM f GROUP BY 1, 2
"""


def daily_report(spark: SparkSession, delivery: str) -> DataFrame:
    """Searches, successes and users per day of the raw log files at ``delivery``.

    A line needs a user number, a valid time and, if it has a rank, a whole number
    there.  Other lines are written to a folder of their own with the path of their
    file.  Blank lines and headers are skipped, and a line ends with LF, CR or CRLF.
    """
    lines = spark.read.text(delivery).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
    accepted = "anon_id IS NOT NULL AND query_time IS NOT NULL AND (item_rank IS NOT NULL OR NOT has_rank)"
    has_rank = field(fields("line"), 4).isNotNull().alias("has_rank")
    judged = parse_log_lines(lines.select("*", has_rank), keep=["file_name", "line", "has_rank"])
    store(judged.where(f"NOT ({accepted})").select("file_name", "line"), "daily_report_rejected")
    rows = judged.where(accepted).withColumn("search_date", date_part("query_time"))
    successful = F.col("has_rank") | F.col("click_url").isNotNull()
    per_user = rows.groupBy("search_date", "anon_id").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(successful).alias("successful"))
    return store(per_user.groupBy("search_date").agg(
        F.sum("searches").alias("searches"), F.sum("successful").alias("successful"),
        F.count(F.lit(1)).alias("users")), "daily_report")


def create_log_table(history: DataFrame, table: str) -> None:
    """Start a log table at ``table`` holding ``history`` as its first batch."""
    rows = history.select(*LOG_COLUMNS).withColumn("batch", F.lit(HISTORY_BATCH))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{table}/rows"))


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """The delivered files whose rows are in the table (empty for a new table)."""
    try:
        return spark.read.parquet(f"{table}/loaded").select("file_name")
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error).lower():
            return spark.createDataFrame([], "file_name string")
        raise


def write_delivery_rows(lines: DataFrame, table: str) -> DataFrame:
    """Write the rows of every delivered file not yet recorded; return those files.

    Each file's rows replace that file's folder as a whole when the job
    commits, so writing a file again never duplicates its lines.
    """
    spark = lines.sparkSession
    new = lines.join(loaded_files(spark, table), "file_name", "left_anti")
    new_files = new.select("file_name").distinct()
    if new_files.isEmpty():
        return new_files
    rows = parse_log_lines(new, keep=["file_name"]).withColumn("batch", F.concat(F.lit("file-"), "file_name"))
    # Rebalance on the file: adaptive execution splits a file holding a large
    # share of the delivery over several writers and merges small files'
    # rows, so each folder gets a few well-sized files.
    (rows.select(*LOG_COLUMNS, "batch")
         .hint("rebalance", "batch")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{table}/rows"))
    return new_files


def record_files(files: DataFrame, table: str) -> None:
    """Record delivered files as loaded, after their rows are in place."""
    files.write.mode("append").parquet(f"{table}/loaded")


def append_delivery(lines: DataFrame, table: str) -> bool:
    """Append the rows of delivered files not loaded yet; return whether any file was new.

    Rows are written first and the files recorded second.  A job stopped
    between the two leaves files unrecorded; the next run writes their
    folders again, replacing them, and then records them.
    """
    new_files = write_delivery_rows(lines, table)
    if new_files.isEmpty():
        return False
    record_files(new_files, table)
    return True


def read_log_table(spark: SparkSession, table: str) -> DataFrame:
    """The typed search log held by a log table."""
    return spark.read.parquet(f"{table}/rows").select(*LOG_COLUMNS)


def merge_new_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a delivery of raw lines to the log history exactly once; return the merged log.

    The delivery is applied twice, as a restarted job would: the second
    application finds every file recorded and adds nothing.
    """
    table = new_output_path(spark, "search_log_table")
    create_log_table(search_log(spark, data_dir), table)
    delivery = log_lines(spark, data_dir)
    append_delivery(delivery, table)
    append_delivery(delivery, table)
    return read_log_table(spark, table)


MERGE_NEW_LOG_LINES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT anon_id, query, query_time, item_rank, click_url FROM search_log
UNION ALL
SELECT anon_id, query, query_time, item_rank, click_url FROM parsed
"""
