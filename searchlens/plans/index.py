"""Jobs that build and query the content table and the inverted keyword index.

Stored tables are written to fresh locations under the shared folder: the
content table range-partitioned and sorted by ``article_id``, the index by
``keyword, article_id`` so that keyword filters skip row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.text import article_id
from searchlens.operators import index as ops
from searchlens.operators.keywords import keyword_counts, rank_top, top_keywords
from searchlens.operators.ranking import ranked_title_search as best_titles
from searchlens.plans.common import store
from searchlens.session import new_output_path, shared_dir
from searchlens.sources.keyed import append_missing, append_rows, merge_keyed, scan_table, write_keyed
from searchlens.sources.tables import (
    lookup_requests,
    ranked_keywords,
    search_log,
    stop_words,
    title_loads,
    titles,
)

# Default keyword of the single look-up job: the most common title word.
DEFAULT_LOOKUP_KEYWORD = "The"

_ARTICLES_CTE = """
t AS (SELECT DISTINCT split_part(title, chr(9), 1) AS title FROM titles
      WHERE split_part(title, chr(9), 1) <> ''),
a AS (SELECT md5(title) AS article_id, title FROM t),
p AS (SELECT DISTINCT article_id,
             unnest(list_filter(string_split(title, '_'), lambda x: x <> '')) AS keyword FROM a)
"""


def build_content_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every distinct title an MD5 id and store them as a keyed table."""
    path = new_output_path(spark, "content")
    write_keyed(ops.content_by_id(titles(spark, data_dir).select("title").distinct()), path)  # distinct titles have distinct ids
    return scan_table(spark, path, ["article_id", "title"])


BUILD_CONTENT_TABLE_SQL = f"""
WITH {_ARTICLES_CTE}
SELECT article_id, title FROM a
"""


def build_keyword_index(spark: SparkSession, data_dir: str, lowercase: bool = False) -> DataFrame:
    """Build the inverted index from title keywords to article ids, stored by keyword."""
    return scan_table(spark, store_keyword_index(spark, data_dir, lowercase), ops.INDEX_COLUMNS)


def store_keyword_index(spark: SparkSession, data_dir: str, lowercase: bool = False) -> str:
    """Write the index of all titles to a new location and return it, for the look-up jobs to read."""
    index = ops.build_index(ops.build_content(titles(spark, data_dir)), lowercase)
    path = new_output_path(spark, "folded_index" if lowercase else "index")
    write_keyed(ops.index_by_keyword(index), path)  # an article has each of its words once
    return path


BUILD_KEYWORD_INDEX_SQL = f"""
WITH {_ARTICLES_CTE}
SELECT md5(keyword || ',' || article_id) AS posting_id, keyword, article_id FROM p
"""


def build_folded_keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inverted index with lower-cased keywords, so look-ups ignore case."""
    return build_keyword_index(spark, data_dir, lowercase=True)


BUILD_FOLDED_KEYWORD_INDEX_SQL = f"""
WITH {_ARTICLES_CTE}, f AS (SELECT DISTINCT lower(keyword) AS keyword, article_id FROM p)
SELECT md5(keyword || ',' || article_id) AS posting_id, keyword, article_id FROM f
"""


def _index(spark: SparkSession, data_dir: str, lowercase: bool = False, stored: str | None = None) -> DataFrame:
    """The index stored at ``stored``, if given; otherwise built from the titles."""
    if stored:
        return scan_table(spark, stored, ops.INDEX_COLUMNS)
    return ops.build_index(ops.build_content(titles(spark, data_dir)), lowercase)


def keyword_posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every title keyword, the number of articles and their sorted ids."""
    return ops.posting_lists(_index(spark, data_dir))


KEYWORD_POSTING_LISTS_SQL = f"""
WITH {_ARTICLES_CTE}
SELECT keyword, count(*) AS articles, list_sort(list(article_id)) AS article_ids FROM p GROUP BY 1
"""


def lookup_keyword(spark: SparkSession, data_dir: str,
                   keyword: str | None = DEFAULT_LOOKUP_KEYWORD, stored_index: str | None = None) -> DataFrame:
    """All articles whose title has ``keyword`` as a word (exact, case-sensitive).

    With the location of a ``stored_index`` no title is read: the scan skips to the keyword.
    """
    return ops.lookup_keyword(_index(spark, data_dir, stored=stored_index), keyword)


LOOKUP_KEYWORD_SQL = f"""
WITH {_ARTICLES_CTE}
SELECT keyword, article_id FROM p WHERE keyword = 'The'
"""


def answer_lookup_requests(spark: SparkSession, data_dir: str, stored_index: str | None = None) -> DataFrame:
    """Answer every look-up request against the title index, stored or built here, in one pass.

    Repeated titles give repeated postings, which are made distinct on their way to the requests.
    """
    requests = lookup_requests(spark, data_dir).select("request_id", "keyword")
    if stored_index:
        index = _index(spark, data_dir, stored=stored_index)
    else:
        index = ops.build_index(titles(spark, data_dir).select(article_id("title").alias("article_id"), "title"))
    return ops.lookup_keywords(ops.requested_postings(index, requests), requests)


ANSWER_LOOKUP_REQUESTS_SQL = f"""
WITH {_ARTICLES_CTE}
SELECT r.request_id, r.keyword, p.article_id FROM lookup_requests r JOIN p ON p.keyword = r.keyword
"""


def popular_keyword_lookup_draws(spark: SparkSession, data_dir: str, head: int = 5,
                                 draws: int = 10, seed: int = 42, stored_index: str | None = None) -> DataFrame:
    """Draw keywords from the most popular ones and write the articles of each draw."""
    shared_dir(spark)
    ranked = top_keywords(search_log(spark, data_dir), stop_words(spark, data_dir), head).checkpoint()
    hits = ops.lookup_popular_sample(_index(spark, data_dir, stored=stored_index), ranked, head, draws, seed)
    return store(hits, "popular_keyword_lookup_draws")


POPULAR_KEYWORD_LOOKUP_DRAWS_SQL = f"""
WITH {_ARTICLES_CTE},
w AS (SELECT unnest(list_filter(string_split(query, ' '), lambda x: x <> '')) AS keyword
      FROM search_log WHERE query IS NOT NULL),
c AS (SELECT keyword, count(*) AS n FROM w WHERE keyword NOT IN (SELECT word FROM stop_words) GROUP BY 1),
h AS (SELECT keyword, row_number() OVER (ORDER BY n DESC, keyword) AS rank FROM c
      ORDER BY n DESC, keyword LIMIT 5),
d AS (SELECT i AS draw_id,
             CAST(('0x' || substr(md5('42:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT
                  % (SELECT count(*) FROM h) + 1 AS BIGINT) AS rank
      FROM range(10) r(i))
SELECT d.draw_id, h.keyword, p.article_id FROM d JOIN h USING (rank) JOIN p USING (keyword)
"""


def load_title_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge successive title loads into the content table, later loads replacing earlier rows.

    The first load is ``titles``; then each ``load_no`` of ``title_loads``
    in order.  Every merge writes a new table version; a version that
    already exists is never overwritten.  Rows are merged by title, from which
    the id follows.
    """
    loads = title_loads(spark, data_dir)
    path = new_output_path(spark, "content")
    write_keyed(ops.content_by_id(titles(spark, data_dir).select("title").distinct()), path)
    for load_no in sorted(r["load_no"] for r in loads.select("load_no").distinct().collect()):
        batch = loads.where(F.col("load_no") == load_no).select("title")
        next_path = new_output_path(spark, "content")
        write_keyed(ops.content_by_id(merge_keyed(batch, "title", spark.read.parquet(path).select("title"))), next_path)
        path = next_path
    return spark.read.parquet(path).select("article_id", "title")


LOAD_TITLE_BATCHES_SQL = """
WITH t AS (SELECT split_part(title, chr(9), 1) AS title FROM titles
           UNION ALL SELECT split_part(title, chr(9), 1) FROM title_loads)
SELECT DISTINCT md5(title) AS article_id, title FROM t WHERE title <> ''
"""


def update_keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the postings of each title load into the existing keyword index.

    Only the postings of a load's titles are computed, and only those that the
    index lacks are written, so a title loaded again changes nothing.
    """
    loads = title_loads(spark, data_dir)
    path = store_keyword_index(spark, data_dir)
    for load_no in sorted(r["load_no"] for r in loads.select("load_no").distinct().collect()):
        postings = ops.build_index(ops.build_content(loads.where(F.col("load_no") == load_no)))
        append_missing(postings, path, ["keyword", "article_id"])
    return scan_table(spark, path, ops.INDEX_COLUMNS)


UPDATE_KEYWORD_INDEX_SQL = """
WITH t AS (SELECT split_part(title, chr(9), 1) AS title FROM titles
           UNION SELECT split_part(title, chr(9), 1) FROM title_loads),
a AS (SELECT md5(title) AS article_id, title FROM t WHERE title <> ''),
p AS (SELECT DISTINCT article_id,
             unnest(list_filter(string_split(title, '_'), lambda x: x <> '')) AS keyword FROM a)
SELECT md5(keyword || ',' || article_id) AS posting_id, keyword, article_id FROM p
"""


def search_stored_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store articles and index, add later title loads to both, and answer the requests from them.

    Gives each requested keyword's articles with their titles and the number of requests.
    The index is built from the stored articles and holds no posting ids, which no look-up reads.
    Articles are sorted by id within each file, as their titles were dealt out to make them distinct.
    """
    content, index = new_output_path(spark, "content"), new_output_path(spark, "index")
    write_keyed(ops.build_content(titles(spark, data_dir)).sortWithinPartitions("article_id"), content)
    postings = ops.index_by_keyword(ops.build_index(scan_table(spark, content)))
    write_keyed(postings.select("keyword", "article_id"), index)
    loads = title_loads(spark, data_dir)
    for load_no in sorted(r["load_no"] for r in loads.select("load_no").distinct().collect()):
        add_titles(loads.where(F.col("load_no") == load_no), content, index, in_step=True)
    return ops.search_titles(scan_table(spark, index), scan_table(spark, content), lookup_requests(spark, data_dir))


def add_titles(load: DataFrame, content_path: str, index_path: str, in_step: bool = False) -> None:
    """Add a load of titles to a stored content table and its index; titles they hold change nothing.

    An earlier load that stopped half-way may have left articles without postings, so the index is
    searched for those of the whole load.  A caller that wrote both tables itself and saw every load
    end knows them to be ``in_step``: then only new articles lack postings, and the index is not read.
    """
    articles, key = ops.build_content(load), ["keyword", "article_id"]
    new = append_missing(articles, content_path, ["article_id"])
    stored_columns = scan_table(load.sparkSession, index_path).columns  # with or without posting ids
    if in_step:
        append_rows(ops.build_index(new).select(*stored_columns), index_path, key)
    else:
        append_missing(ops.build_index(articles).select(*stored_columns), index_path, key)


SEARCH_STORED_TITLES_SQL = """
WITH t AS (SELECT split_part(title, chr(9), 1) AS title FROM titles
           UNION SELECT split_part(title, chr(9), 1) FROM title_loads),
p AS (SELECT DISTINCT title, unnest(string_split(title, '_')) AS keyword FROM t)
SELECT keyword, md5(title) AS article_id, title, count(*) AS requests
FROM lookup_requests JOIN p USING (keyword) WHERE keyword <> '' GROUP BY keyword, title
"""


def keyword_lookup_from_ranked_file(spark: SparkSession, data_dir: str, stored_index: str | None = None) -> DataFrame:
    """The articles of every keyword in the saved ranked keyword file, from a stored index."""
    path = stored_index or store_keyword_index(spark, data_dir)
    return ops.lookup_keywords(_index(spark, data_dir, stored=path), ranked_keywords(spark, data_dir))


KEYWORD_LOOKUP_FROM_RANKED_FILE_SQL = f"""
WITH {_ARTICLES_CTE}
SELECT line_no, keyword, article_id
FROM (SELECT line_no, split_part(line, chr(9), 1) AS keyword FROM ranked_keywords) JOIN p USING (keyword)
"""


def article_title_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that people search for by name: searches and users whose query spells the title."""
    return ops.title_demand(search_log(spark, data_dir), titles(spark, data_dir))


ARTICLE_TITLE_DEMAND_SQL = f"""
WITH {_ARTICLES_CTE},
n AS (SELECT article_id, title,
             array_to_string(list_filter(string_split(lower(title), '_'), lambda x: x <> ''), ' ') AS name FROM a),
q AS (SELECT anon_id, array_to_string(list_filter(string_split(lower(query), ' '), lambda x: x <> ''), ' ') AS name
      FROM search_log)
SELECT article_id, title, count(*) AS searches, count(DISTINCT anon_id) AS users
FROM n JOIN q USING (name) WHERE name <> '' GROUP BY 1, 2
"""


def conjunctive_title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, the articles whose titles contain all its words, ignoring case."""
    requests = lookup_requests(spark, data_dir).select("request_id", "keyword")
    # The search reads the folded index three times (word frequencies,
    # candidates, checks); it is built from the titles once and checkpointed.
    shared_dir(spark)
    folded = _index(spark, data_dir, lowercase=True).select("keyword", "article_id").checkpoint()
    return ops.conjunctive_search(folded, requests)


CONJUNCTIVE_TITLE_SEARCH_SQL = f"""
WITH {_ARTICLES_CTE},
f AS (SELECT DISTINCT lower(keyword) AS keyword, article_id FROM p),
rw AS (SELECT DISTINCT request_id, unnest(list_filter(string_split(lower(keyword), ' '), lambda x: x <> '')) AS word
       FROM lookup_requests WHERE keyword IS NOT NULL),
n AS (SELECT request_id, count(*) AS words FROM rw GROUP BY 1)
SELECT rw.request_id, f.article_id FROM rw JOIN f ON f.keyword = rw.word JOIN n USING (request_id)
GROUP BY rw.request_id, f.article_id, n.words HAVING count(*) = n.words
"""


def top_keyword_article_counts(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """For the ``k`` most searched keywords, the number of titles containing each."""
    shared_dir(spark)
    top = rank_top(keyword_counts(search_log(spark, data_dir), stop_words(spark, data_dir)), k)
    # The ranking (k rows) is read twice; checkpointed, the log is counted once.
    return ops.top_keyword_article_counts(top.checkpoint(), _index(spark, data_dir))


TOP_KEYWORD_ARTICLE_COUNTS_SQL = f"""
WITH {_ARTICLES_CTE},
w AS (SELECT unnest(list_filter(string_split(query, ' '), lambda x: x <> '')) AS keyword
      FROM search_log WHERE query IS NOT NULL),
c AS (SELECT keyword, count(*) AS occurrences FROM w
      WHERE keyword NOT IN (SELECT word FROM stop_words) GROUP BY 1),
top AS (SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, keyword) AS INTEGER) AS rank,
               keyword, occurrences FROM c ORDER BY occurrences DESC, keyword LIMIT 50),
pc AS (SELECT keyword, count(*) AS articles FROM p GROUP BY 1)
SELECT rank, keyword, occurrences, coalesce(articles, 0) AS articles FROM top LEFT JOIN pc USING (keyword)
"""


def lookup_hit_rate_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many keyword look-ups found at least one article."""
    words = ops.title_word_set(titles(spark, data_dir))
    return ops.lookup_hit_rate_per_day(lookup_requests(spark, data_dir), words)


LOOKUP_HIT_RATE_PER_DAY_SQL = f"""
WITH {_ARTICLES_CTE}, v AS (SELECT DISTINCT keyword FROM p),
m AS (SELECT r.requested_at, v.keyword IS NOT NULL AS hit
      FROM lookup_requests r LEFT JOIN v ON v.keyword = r.keyword)
SELECT CAST(requested_at AS DATE) AS request_date, count(*) AS requests,
       count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE NOT hit) AS misses,
       100.0::DOUBLE * count(*) FILTER (WHERE hit) / count(*) AS hit_pct
FROM m GROUP BY 1
"""


def ranked_title_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each look-up request, the ``k`` articles whose titles match it best, best first."""
    return best_titles(titles(spark, data_dir), lookup_requests(spark, data_dir), k)


RANKED_TITLE_SEARCH_SQL = """
WITH t AS (SELECT DISTINCT split_part(title, chr(9), 1) AS title FROM titles),
a AS (SELECT title, list_filter(string_split(lower(title), '_'), lambda x: x <> '') AS words FROM t),
s AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM a WHERE len(words) > 0),
o AS (SELECT title, len(words) AS l, unnest(words) AS word FROM a),
p AS (SELECT title, l, word, count(*) AS f FROM o GROUP BY ALL),
c AS (SELECT word, count(*) AS held FROM p GROUP BY 1),
r AS (SELECT DISTINCT request_id, unnest(string_split(lower(keyword), ' ')) AS word FROM lookup_requests),
m AS (SELECT request_id, title, round(sum(ln(1 + (n - held + 0.5) / (held + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)), 6) AS score
      FROM r JOIN p USING (word) JOIN c USING (word), s GROUP BY 1, 2)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, title) AS INTEGER) AS rank,
       md5(title) AS article_id, title, score
FROM m QUALIFY rank <= 10
"""
