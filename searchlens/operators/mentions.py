"""Articles that searches mention by name, also in the middle of a longer query.

Every run of words of a search that is as long as some title is looked up among the
titles by an equi-join, so only true mentions leave the join.  Most runs name no title,
and nearly all of those are dropped where they are made, before the join shuffles and sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.text import article_id, query_words
from searchlens.sources.keyed import likely_rows


def article_mentions(log: DataFrame, titles: DataFrame) -> DataFrame:
    """``search, position, article_id, title`` for every title that stands in a distinct search.

    A search is its lower-cased words joined by one space.  The words of a title, split at
    ``_`` and at spaces, must stand in it next to each other and in order; ``position``
    counts from 1.  A mention inside a longer one is dropped, while mentions that merely
    overlap all stay.  Titles that differ only in case are separate articles of one name.
    """
    words = F.array_remove(F.split(F.lower("title"), "[_ ]", -1), "")
    named = titles.select("title", words.alias("words")).where(F.size("words") > 0).select(
        "title", F.array_join("words", " ").alias("name"), F.size("words").alias("n_words"))
    # One row per title length: as many as the longest title has words, at most.
    sizes = named.groupBy("n_words").agg(F.approx_count_distinct("name").alias("names")).collect()
    lengths = F.array(*(F.lit(r["n_words"]) for r in sizes)).cast("array<int>")

    searches = log.select(query_words("query", lowercase=True).alias("words")).where(F.size("words") > 0).distinct()
    run = lambda start, length: F.struct(start.alias("position"), (start + length).alias("stop"), F.array_join(
        F.slice("words", start, length), " ").alias("name"))
    runs = F.flatten(F.transform(F.filter(lengths, lambda n: n <= F.size("words")), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("words") - n + 1), lambda start: run(start, n))))
    found = searches.select(F.array_join("words", " ").alias("search"), F.explode(runs).alias("run")).select("search", "run.*")
    likely = likely_rows(found, named.select("name"), max(sum(r["names"] for r in sizes), 1))
    mentions = likely.join(named.select("name").distinct(), "name")

    # In this order, whatever holds a mention comes before it and reaches at least as far.
    before = Window.partitionBy("search").orderBy("position", F.desc("stop")).rowsBetween(Window.unboundedPreceding, -1)
    outer = mentions.withColumn("reached", F.max("stop").over(before)).where("reached IS NULL OR reached < stop")
    return outer.join(named.select("name", "title").distinct(), "name").select(
        "search", "position", article_id("title").alias("article_id"), "title")
