"""Ranked title search: the articles whose titles match a request best.

A request word counts for more the fewer titles hold it, the oftener it stands in
the title and the shorter the title is (BM25).

The commonest word of a request is never looked up in full.  A title that shares only
that word can be among the best ``k`` only if it is one of the ``k`` best for the word
alone, and any other title also shares a rarer word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.text import article_id, query_words, title_words
from searchlens.session import shared_dir

#: How soon further occurrences of a word add little, and how much of the weight depends on title length.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def _weight(word: Column, words: Column, mean_words: float) -> Column:
    """What occurrences of ``word`` among the title's ``words`` are worth, before its rarity."""
    times = F.size(F.filter(words, lambda w: w == word)).cast("double")
    length = SATURATION * (1 - LENGTH_SHARE) + SATURATION * LENGTH_SHARE * F.size(words) / F.lit(mean_words)
    return (SATURATION + 1) * times / (times + length)


def ranked_title_search(titles: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """``request_id, rank, article_id, title, score`` of the ``k`` best titles for each request.

    Case and repeated request words don't matter.  Equal scores, rounded to six decimals, rank
    by title.  Requests without words or matches give no row.  Each distinct set of
    words is searched once.
    """
    shared_dir(titles.sparkSession)
    articles = (titles.select("title").distinct().withColumn("words", title_words("title", lowercase=True))
                      .where(F.size("words") > 0).checkpoint())
    n_articles, mean_words = articles.agg(F.count("*"), F.avg(F.size("words"))).first()
    postings = articles.withColumn("word", F.explode(F.array_distinct("words")))
    held = F.col("held_by").cast("double")
    rarity = F.log(1 + (n_articles - held + 0.5) / (held + 0.5))
    known = postings.groupBy("word").agg(F.count("*").alias("held_by")).withColumn("rarity", rarity)

    asked = requests.select("request_id", F.array_sort(F.array_distinct(query_words("keyword", lowercase=True))).alias(
        "asked")).where(F.size("asked") > 0)
    terms = asked.select("asked").distinct().withColumn("word", F.explode("asked")).join(known, "word")
    searches = (terms.groupBy("asked").agg(F.array_sort(F.collect_list(F.struct("held_by", "word", "rarity"))).alias("terms"))
                     .withColumn("common", F.element_at("terms", -1)["word"]).checkpoint())

    score = lambda terms: F.round(F.aggregate(terms, F.lit(0.0), lambda total, t: total + t["rarity"] * _weight(
        t["word"], F.col("words"), mean_words)), 6)
    common = searches.select(F.col("common").alias("word"), F.filter("terms", lambda t: t["word"] == F.col("common")).alias(
        "alone")).distinct()
    best_alone = Window.partitionBy("word").orderBy(F.desc("score"), "title")
    heads = (postings.join(common, "word").withColumn("score", score(F.col("alone")))
                     .withColumn("place", F.row_number().over(best_alone)).where(F.col("place") <= k)
                     .select("word", "title", "words"))
    rarer = searches.select("asked", "terms", F.explode(F.slice("terms", 1, F.size("terms") - 1)["word"]).alias("word"))
    found = (searches.withColumnRenamed("common", "word").join(heads, "word").select("asked", "terms", "title", "words")
             .union(rarer.join(postings, "word").select("asked", "terms", "title", "words")))
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "title")
    ranked = (found.dropDuplicates(["asked", "title"]).select("asked", "title", score(F.col("terms")).alias("score"))
                   .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    return asked.join(ranked, "asked").select("request_id", "rank", article_id("title").alias("article_id"), "title", "score")
