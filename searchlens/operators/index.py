"""Article content table, inverted keyword index and keyword look-ups.

``content`` maps ``article_id`` (MD5 of the title) to the title.  ``index``
holds one posting per distinct ``(keyword, article_id)`` with
``posting_id = MD5(keyword,article_id)``.  Building the index needs no
shuffle of its own: postings are generated per article from its distinct
words, and distinct titles give distinct article ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.text import (
    article_id,
    md5_hex,
    posting_id,
    query_words,
    title_words,
)
from searchlens.sources.keyed import likely_rows

INDEX_COLUMNS = ["posting_id", "keyword", "article_id"]


def build_content(titles: DataFrame) -> DataFrame:
    """One row per distinct title (case-sensitive): ``article_id, title``."""
    return titles.select("title").distinct().select(article_id("title").alias("article_id"), "title")


def build_index(content: DataFrame, lowercase: bool = False) -> DataFrame:
    """Inverted index: one posting per distinct word of each article.

    Case, punctuation and stop words are kept unless ``lowercase``, which
    folds words first (``Fox`` and ``fox`` in one title give one posting).
    """
    words = content.select("article_id",
                           F.explode(F.array_distinct(title_words("title", lowercase))).alias("keyword"))
    return words.select(posting_id("keyword", "article_id").alias("posting_id"), "keyword", "article_id")


def content_by_id(titles: DataFrame) -> DataFrame:
    """Distinct ``titles`` with their ids, dealt and sorted by id for a stored table.

    Ids follow from the titles after the shuffle, which moves the titles alone.
    """
    dealt = titles.select("title").repartitionByRange(article_id("title"))
    return dealt.select(article_id("title").alias("article_id"), "title").sortWithinPartitions("article_id")


def index_by_keyword(index: DataFrame) -> DataFrame:
    """The postings of ``index``, dealt and sorted by keyword and article for a stored table.

    The shuffle moves article ids as bytes, half as long as their hex digits, and no posting ids.
    """
    packed = index.select("keyword", F.unhex("article_id").alias("article"))
    dealt = packed.repartitionByRange("keyword", "article").sortWithinPartitions("keyword", "article")
    found = dealt.select("keyword", F.lower(F.hex("article")).alias("article_id"))
    return found.select(posting_id("keyword", "article_id").alias("posting_id"), "keyword", "article_id")


def title_word_set(titles: DataFrame, lowercase: bool = False) -> DataFrame:
    """Distinct words over all titles (column ``keyword``)."""
    return titles.select(F.explode(title_words("title", lowercase)).alias("keyword")).distinct()


def lookup_keyword(index: DataFrame, keyword: str | None) -> DataFrame:
    """Articles whose title has a word exactly equal to ``keyword``.

    On a stored index the equality is pushed into the Parquet scan, and the
    keyword-sorted layout lets it skip row groups.  An empty or missing
    keyword finds nothing.
    """
    if not keyword:
        return index.select("keyword", "article_id").limit(0)
    return index.where(F.col("keyword") == F.lit(keyword)).select("keyword", "article_id")


def lookup_keywords(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer a table of requests in one join on the exact keyword.

    A repeated request repeats its hits; a miss, an empty or a NULL keyword
    gives no row.  Hot keywords are split by adaptive skew-join handling.
    A merge join gives the rows of its left side one after the other: with the postings
    there, equal article ids follow each other and take little space in stored answers.
    """
    wanted = requests.where(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
    postings = index.select("keyword", "article_id")
    return postings.join(wanted, "keyword").select(*requests.columns, "article_id")


def requested_postings(index: DataFrame, requests: DataFrame) -> DataFrame:
    """The distinct postings of requested keywords, and of a few others, dealt by keyword for a join.

    Postings of ``index`` may repeat, as those of repeated titles do.  One shuffle moves them to
    their keyword and makes them distinct, with article ids as bytes, half as long as their hex digits.
    """
    wanted = requests.where(F.col("keyword") != "").select("keyword")
    count = wanted.select(F.count_distinct("keyword")).first()[0]
    packed = index.select("keyword", F.unhex("article_id").alias("article"))
    dealt = likely_rows(packed, wanted, max(count, 1)).repartition("keyword").distinct()
    return dealt.select("keyword", F.lower(F.hex("article")).alias("article_id"))


def search_titles(index: DataFrame, content: DataFrame, requests: DataFrame) -> DataFrame:
    """Per distinct requested keyword and article having it: the title and the number of requests.

    Shuffles move article ids as bytes, half as long as their hex digits, and titles without
    their ids, which follow from them.
    """
    asked = requests.groupBy("keyword").agg(F.count(F.lit(1)).alias("requests"))
    packed = index.select("keyword", F.unhex("article_id").alias("article_id"))
    found = lookup_keywords(packed, asked).withColumnRenamed("article_id", "article")
    titled = found.join(content.select("title"), F.col("article") == F.unhex(article_id("title")))
    return titled.select("keyword", F.lower(F.hex("article")).alias("article_id"), "title", "requests")


def title_demand(log: DataFrame, titles: DataFrame) -> DataFrame:
    """Per article, how many searches and users spell its title, whatever the case and repeated separators.

    Searches are summed per name and user before the shuffle, so a name that many
    ask for reaches its task as one row per user at most.
    """
    names = log.select("anon_id", F.array_join(query_words(lowercase=True), " ").alias("name")).where("name != ''")
    asked = (names.groupBy("name", "anon_id").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("name").agg(F.sum("n").alias("searches"), F.count("anon_id").alias("users")))
    articles = build_content(titles).withColumn("name", F.array_join(title_words(lowercase=True), " "))
    return articles.join(asked, "name").select("article_id", "title", "searches", "users")


def posting_lists(index: DataFrame) -> DataFrame:
    """Per keyword: number of articles and their ids, distinct and sorted."""
    return (index.groupBy("keyword")
                 .agg(F.count(F.lit(1)).alias("articles"),
                      F.array_sort(F.collect_list("article_id")).alias("article_ids")))


def draw_ranks(spark, draws: int, head: int, seed: int = 42) -> DataFrame:
    """Seeded draws with replacement: ``draw_id`` and the drawn ``rank`` in ``1..head``.

    The rank is the first 8 hex digits of MD5(``seed:draw_id``) read as an
    integer, modulo ``head``, plus one.
    """
    hex8 = F.substring(md5_hex(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string"))), 1, 8)
    rank = (F.conv(hex8, 16, 10).cast("bigint") % F.lit(head) + 1).cast("int")
    return spark.range(draws).select(F.col("id").alias("draw_id"), rank.alias("rank"))


def lookup_popular_sample(index: DataFrame, ranked: DataFrame, head: int = 5, draws: int = 10,
                          seed: int = 42) -> DataFrame:
    """Draw keywords from the ``head`` most popular ones and return their articles.

    ``ranked`` holds ``rank, keyword``.  The head has at most ``head`` rows,
    so its size is read on the driver; an empty head gives no rows.
    """
    top = ranked.where(F.col("rank") <= head).select("rank", "keyword")
    h = top.count()
    if h == 0:
        return index.select(F.lit(0).cast("bigint").alias("draw_id"), "keyword", "article_id").limit(0)
    picks = draw_ranks(index.sparkSession, draws, h, seed).join(top, "rank")
    return (picks.join(index.select("keyword", "article_id"), "keyword")
                 .select("draw_id", "keyword", "article_id"))


def conjunctive_search(folded_index: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, the articles whose (lower-cased) title words include all its words.

    Request words are split at spaces and lower-cased.  Requests for one word are
    plain look-ups.  Each distinct set of more words is searched once, however many
    requests share it.  It is matched first through its rarest word (the one with the
    fewest postings), which bounds the candidates; the other words are then checked
    against the index by an equi-join on ``(keyword, article_id)``.  Both parts give
    an article's requests one after the other, as in :func:`lookup_keywords`.
    """
    asked = requests.select("request_id",
                            F.array_sort(F.array_distinct(query_words("keyword", lowercase=True))).alias("asked"))
    single = asked.where(F.size("asked") == 1).select("request_id", F.get("asked", 0).alias("keyword"))
    multi = asked.where(F.size("asked") > 1)
    req_words = multi.select("asked").distinct().select("asked", F.size("asked").alias("n_words"),
                                                        F.explode("asked").alias("keyword"))
    postings = folded_index.select("keyword", "article_id")
    frequency = postings.groupBy("keyword").agg(F.count(F.lit(1)).alias("df"))
    known = req_words.join(frequency, "keyword")
    rarest = (known.groupBy("asked", "n_words")
                   .agg(F.count(F.lit(1)).alias("known"),
                        F.min(F.struct("df", "keyword")).alias("r"))
                   .where(F.col("known") == F.col("n_words"))
                   .select("asked", "n_words", F.col("r.keyword").alias("keyword")))
    candidates = rarest.join(postings, "keyword").select("asked", "n_words", "article_id")
    found = (candidates.join(req_words.select("asked", "keyword"), "asked")
                       .join(postings, ["keyword", "article_id"], "left_semi")
                       .groupBy("asked", "article_id", "n_words").agg(F.count(F.lit(1)).alias("found"))
                       .where(F.col("found") == F.col("n_words"))
                       .select("asked", "article_id"))
    one_word = lookup_keywords(postings, single).select("request_id", "article_id")
    return one_word.unionByName(found.join(multi, "asked").select("request_id", "article_id"))


def top_keyword_article_counts(top: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``articles``: the number of articles having each top keyword (0 if none).

    ``top`` is a bounded ranking (k rows); only the postings of its keywords
    are counted, by a semi-join against it.
    """
    postings = index.join(top.select("keyword"), "keyword", "left_semi")
    counts = postings.groupBy("keyword").agg(F.count(F.lit(1)).alias("articles"))
    return (top.join(counts, "keyword", "left")
               .select("rank", "keyword", "occurrences",
                       F.coalesce("articles", F.lit(0)).alias("articles")))


def lookup_hit_rate_per_day(requests: DataFrame, title_words_df: DataFrame) -> DataFrame:
    """Per request day: requests, hits (keyword is a title word), misses, hit share."""
    marked = title_words_df.select("keyword", F.lit(True).alias("_hit"))
    joined = requests.join(marked, "keyword", "left")
    return (joined.groupBy(F.to_date("requested_at").alias("request_date"))
                  .agg(F.count(F.lit(1)).alias("requests"),
                       F.count("_hit").alias("hits"))
                  .withColumn("misses", F.col("requests") - F.col("hits"))
                  .withColumn("hit_pct", F.try_divide(F.lit(100.0) * F.col("hits"), F.col("requests"))))


def title_case_collisions(titles: DataFrame) -> DataFrame:
    """Groups of two or more distinct titles that differ only in letter case."""
    distinct = titles.select("title").distinct()
    return (distinct.groupBy(F.lower("title").alias("folded_title"))
                    .agg(F.count(F.lit(1)).alias("variants"),
                         F.array_sort(F.collect_list("title")).alias("titles"))
                    .where(F.col("variants") >= 2))
