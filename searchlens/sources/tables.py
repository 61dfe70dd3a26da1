"""Readers for the input tables, each with a declared schema.

Tables are Parquet files or folders named ``<table>.parquet`` inside one data
folder.  Every reader selects only the declared columns, so the Parquet scan
reads nothing else, and filters applied later are pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.text import title_text

SEARCH_LOG_SCHEMA = ("anon_id bigint, query string, query_time timestamp_ntz, "
                     "item_rank int, click_url string")
LOG_COLUMNS = ["anon_id", "query", "query_time", "item_rank", "click_url"]
LOG_LINES_SCHEMA = "file_name string, line_no bigint, line string"
TITLES_SCHEMA = "title string"
TITLE_LOADS_SCHEMA = "load_no int, title string"
LOOKUP_REQUESTS_SCHEMA = "request_id bigint, keyword string, requested_at timestamp_ntz"
STOP_WORDS_SCHEMA = "word string"
RANKED_KEYWORDS_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "search_log": SEARCH_LOG_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "titles": TITLES_SCHEMA,
    "title_loads": TITLE_LOADS_SCHEMA,
    "lookup_requests": LOOKUP_REQUESTS_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "ranked_keywords": RANKED_KEYWORDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source_path(data_dir: str, name: str) -> str:
    """Path for reading table ``name`` as a file stream.

    A streaming file source watches a folder.  When the table is a folder that
    is used directly; when it is a single file, a glob that matches only that
    file name is used instead, so the stream sees exactly that file.
    """
    path = table_path(data_dir, name)
    if os.path.isdir(path) or "://" in path:
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of table ``name``, in order; no file is opened to find out its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed search log: one row per search or per click on a search."""
    return read_table(spark, data_dir, "search_log")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A delivery of raw log lines: file name, line number, line text."""
    return read_table(spark, data_dir, "log_lines")


def raw_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title dump as stored, one line per row."""
    return read_table(spark, data_dir, "titles")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article titles: the text before any tab, empty titles skipped, repeats kept."""
    return clean_titles(raw_titles(spark, data_dir))


def clean_titles(raw: DataFrame, column: str = "title") -> DataFrame:
    """Cut each title line at its first tab and drop empty titles."""
    return (raw.select(title_text(column).alias("title"), *[c for c in raw.columns if c != column])
               .where(F.col("title") != ""))


def title_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later batches of titles, with their load number, titles cleaned."""
    return clean_titles(read_table(spark, data_dir, "title_loads"))


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword look-ups sent to the title index."""
    return read_table(spark, data_dir, "lookup_requests")


def ranked_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved ranked keyword file as ``line_no, keyword``: the text before any tab, counts left out."""
    return read_table(spark, data_dir, "ranked_keywords").select("line_no", title_text("line").alias("keyword"))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word list as a clean set (see :func:`stop_word_set`)."""
    return stop_word_set(read_table(spark, data_dir, "stop_words"))


def stop_word_set(raw: DataFrame) -> DataFrame:
    """Distinct non-empty words exactly as stored.

    No trimming and no case folding: an entry with a trailing space or with
    capitals stays as it is and later matches only itself.
    """
    return raw.select("word").where(F.col("word") != "").distinct()


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """Read a title dump in text form: one title per line, repeats kept.

    Text after a tab is ignored and empty titles are skipped.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("title"))
    return clean_titles(raw)


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop-word list in text form (one word per line) as a clean set."""
    raw = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("word"))
    return stop_word_set(raw)
