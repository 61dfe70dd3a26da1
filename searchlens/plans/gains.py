"""Jobs that keep a stored result up to date while data arrives, instead of computing it again.

Each delivery owns a partition of every table it adds to, and replaces it as a whole.  Loading
a delivery again, or starting again after a stop half-way, therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.text import date_part, query_words, title_words
from searchlens.plans.ingest import PARSED_LINES_CTE
from searchlens.session import new_output_path
from searchlens.sources.rawlog import parse_log_lines
from searchlens.sources.tables import LOG_COLUMNS, log_lines, search_log, title_loads, titles

HISTORY = "history"


def _replace_parts(rows: DataFrame, path: str, *parts: str) -> None:
    """Write ``rows`` to the table at ``path``; each partition they fall into is replaced as a whole."""
    (rows.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(path))


class SearchGains:
    """Which searches article titles can answer, kept in step with the titles loaded.

    Three tables lie under ``path``: the searches with their words, the titles and the
    searches they made answerable, the last two by the load that brought them.  Queries
    are stored once, with a number that stands for them in the other tables.
    Loads come in ascending order of their number.
    """

    def __init__(self, log: DataFrame, path: str):
        self.spark, self.path = log.sparkSession, path
        words = F.array_distinct(query_words("query", lowercase=True))
        # Equal log rows are one search; each distinct query is judged once for all of its searches.
        (log.select(*LOG_COLUMNS).distinct().groupBy("query").agg(F.count("*").alias("searches"))
            .withColumn("words", words).where(F.size("words") > 0)
            .withColumn("query_no", F.monotonically_increasing_id()).write.parquet(f"{path}/searches"))
        (self.spark.read.parquet(f"{path}/searches").select(F.explode("words").alias("word"), "query_no", "searches")
             .repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{path}/words"))

    def _before(self, table: str, load_no: int, columns: str) -> DataFrame:
        return self.spark.read.schema(f"{columns}, load_no int").parquet(f"{self.path}/{table}").where(F.col("load_no") < load_no)

    def add(self, titles: DataFrame, load_no: int, first: bool = False) -> None:
        """Add a load of titles.  Only searches that share a word with its new titles are looked at."""
        new = titles.select("title").distinct()
        if not first:
            new = new.join(self._before("titles", load_no, "title string"), "title", "left_anti")
        _replace_parts(new.withColumn("load_no", F.lit(load_no)), f"{self.path}/titles", "load_no")
        new = self.spark.read.parquet(f"{self.path}/titles").where(F.col("load_no") == load_no)
        words = new.select(F.explode(title_words("title", lowercase=True)).alias("word")).distinct()
        touched = self.spark.read.parquet(f"{self.path}/words").join(words, "word", "left_semi").select("query_no", "searches").distinct()
        if not first:
            touched = touched.join(self._before("answered", load_no, "query_no long, searches long"), "query_no", "left_anti")
        _replace_parts(touched.withColumn("load_no", F.lit(load_no)), f"{self.path}/answered", "load_no")

    def report(self, load_nos: list[int]) -> DataFrame:
        """What each of the loads brought: new titles, newly answerable searches, and all of these up to it."""
        titles = self.spark.read.schema("title string, load_no int").parquet(f"{self.path}/titles")
        answered = self.spark.read.schema("query_no long, searches long, load_no int").parquet(f"{self.path}/answered")
        counted = self.spark.read.parquet(f"{self.path}/searches").agg(F.coalesce(F.sum("searches"), F.lit(0)).alias("counted"))
        loads = self.spark.createDataFrame([(n,) for n in load_nos], "load_no int")
        gains = answered.groupBy(F.col("load_no").alias("by")).agg(F.sum("searches").alias("gain"))
        new = titles.groupBy("load_no").agg(F.count("*").alias("new_titles"))
        # One row per load on both sides.
        so_far = loads.join(gains, F.col("by") <= F.col("load_no"), "left").groupBy("load_no").agg(
            F.coalesce(F.sum(F.when(F.col("by") == F.col("load_no"), F.col("gain"))), F.lit(0)).alias("newly_resolvable"),
            F.coalesce(F.sum("gain"), F.lit(0)).alias("resolvable"))
        return so_far.join(new, "load_no", "left").join(counted, F.lit(True)).select(
            "load_no", F.coalesce("new_titles", F.lit(0)).alias("new_titles"), "newly_resolvable", "resolvable",
            F.try_divide(100 * F.col("resolvable"), F.col("counted")).alias("pct"))


def title_load_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each title load adds to the searches that titles can answer, from stored tables kept up to date."""
    loads = title_loads(spark, data_dir)
    load_nos = sorted(row["load_no"] for row in loads.select("load_no").distinct().collect())
    gains = SearchGains(search_log(spark, data_dir), new_output_path(spark, "search_gains"))
    gains.add(titles(spark, data_dir), min(load_nos, default=1) - 1, first=True)
    for load_no in load_nos:
        gains.add(loads.where(F.col("load_no") == load_no), load_no)
    return gains.report(load_nos)


TITLE_LOAD_GAINS_SQL = """
WITH l AS (SELECT DISTINCT load_no FROM title_loads),
t AS (SELECT 0 AS load_no, split_part(title, chr(9), 1) AS title FROM titles
      UNION ALL SELECT load_no, split_part(title, chr(9), 1) FROM title_loads),
f AS (SELECT title, min(load_no) AS load_no FROM t WHERE title <> '' GROUP BY 1),
w AS (SELECT word, min(load_no) AS load_no
      FROM (SELECT load_no, unnest(string_split(lower(title), '_')) AS word FROM f) WHERE word <> '' GROUP BY 1),
s AS (SELECT row_number() OVER () AS id, list_filter(string_split(lower(query), ' '), lambda x: x <> '') AS words
      FROM (SELECT DISTINCT * FROM search_log)),
q AS (SELECT id, min(w.load_no) AS load_no FROM (SELECT id, unnest(words) AS word FROM s) LEFT JOIN w USING (word) GROUP BY 1)
SELECT load_no, (SELECT count(*) FROM f WHERE f.load_no = l.load_no) AS new_titles,
       (SELECT count(*) FROM q WHERE q.load_no = l.load_no) AS newly_resolvable,
       (SELECT count(*) FROM q WHERE q.load_no <= l.load_no) AS resolvable,
       100.0::DOUBLE * (SELECT count(*) FROM q WHERE q.load_no <= l.load_no) / nullif((SELECT count(*) FROM q), 0) AS pct
FROM l
"""


class DailyReport:
    """A stored search log by day and delivery, and a report with one stored row per day."""

    def __init__(self, history: DataFrame, path: str):
        self.spark, self.path = history.sparkSession, path
        self._add(history.withColumn("batch", F.lit(HISTORY)))

    def _add(self, rows: DataFrame) -> None:
        dated = rows.select("anon_id", *LOG_COLUMNS[1:], "batch", date_part("query_time").alias("search_date"))
        _replace_parts(dated, f"{self.path}/log", "search_date", "batch")
        # The dates of a delivery, at most one row per day.
        days = [row[0] for row in dated.select("search_date").distinct().collect()]
        log = self.spark.read.schema("anon_id long, query string, query_time timestamp_ntz, item_rank int, "
                                     "click_url string, search_date date, batch string").parquet(f"{self.path}/log")
        touched = F.col("search_date").isin([day for day in days if day])
        log = log.where(touched | F.col("search_date").isNull() if None in days else touched)
        successful = F.col("item_rank").isNotNull() | F.col("click_url").isNotNull()
        users = log.groupBy("search_date", "anon_id").agg(
            F.count("*").alias("searches"), F.count_if(successful).alias("successful"),
            F.count_if(F.col("batch") != HISTORY).alias("added"))
        _replace_parts(users.groupBy("search_date").agg(
            F.sum("searches").alias("searches"), F.sum("successful").alias("successful"),
            F.count("anon_id").alias("users"), F.sum("added").alias("added")), f"{self.path}/report", "search_date")

    def deliver(self, lines: DataFrame) -> None:
        """Add delivered raw lines (``file_name, line_no, line``) and bring the report rows of their dates up to date."""
        self._add(parse_log_lines(lines, keep=["file_name"]).withColumn("batch", F.concat(F.lit("file-"), "file_name")))

    def read(self) -> DataFrame:
        """The report as stored."""
        return self.spark.read.schema("searches long, successful long, users long, added long, search_date date").parquet(
            f"{self.path}/report").select("search_date", "searches", "successful", "users", "added")


def update_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a delivery of raw lines to the stored log, and bring only the report rows of its dates up to date."""
    report = DailyReport(search_log(spark, data_dir), new_output_path(spark, "daily_report_table"))
    report.deliver(log_lines(spark, data_dir))
    return report.read()


UPDATE_DAILY_REPORT_SQL = f"""
WITH {PARSED_LINES_CTE},
b AS (SELECT anon_id, query_time, item_rank, click_url, 0 AS added FROM search_log
      UNION ALL SELECT anon_id, query_time, item_rank, click_url, 1 FROM parsed)
SELECT CAST(query_time AS DATE) AS search_date, count(*) AS searches,
       count(*) FILTER (item_rank IS NOT NULL OR click_url IS NOT NULL) AS successful,
       count(DISTINCT anon_id) AS users, CAST(sum(added) AS BIGINT) AS added
FROM b GROUP BY 1
"""
