"""Title lexicon: first-character histogram, equal-depth ranges, vocabulary.

Equal-depth boundaries need the position of words in the sorted list of all
word occurrences.  Instead of numbering every occurrence in one sorted
stream, occurrences are counted per short prefix.  The prefix totals (a
small table) give each prefix its offset, and only the words of the few
prefixes that contain a wanted position are counted and sorted word by
word.  Sorting by prefix agrees with sorting by the whole word in binary
order, so the positions are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.functions.text import (
    DIGIT_BUCKET,
    OTHER_BUCKET,
    initial_bucket,
    seeded_order_key,
    title_words,
)
from searchlens.operators.keywords import remove_stopwords
from searchlens.operators.logs import share_of_total
from searchlens.session import shared_dir

LETTER_BUCKETS = 26


def title_keywords(titles: DataFrame, lowercase: bool = False,
                   keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence of each title, with a ``keyword`` column.

    The ``keep`` columns ride along (all of them by default).
    """
    keep = titles.columns if keep is None else keep
    return titles.select(*keep, F.explode(title_words("title", lowercase)).alias("keyword"))


def bucket_labels(spark: SparkSession) -> DataFrame:
    """The 28 first-character classes with their display position.

    Positions 1..26 are ``A*`` .. ``Z*``, 27 is ``0...9`` and 28 is ``other``.
    """
    i = F.col("id")
    label = (F.when(i < LETTER_BUCKETS, F.concat(F.expr("chr(65 + id)"), F.lit("*")))
              .when(i == LETTER_BUCKETS, F.lit(DIGIT_BUCKET))
              .otherwise(F.lit(OTHER_BUCKET)))
    return spark.range(LETTER_BUCKETS + 2).select((i + 1).cast("int").alias("position"),
                                                  label.alias("bucket"))


def with_initial_bucket(words: DataFrame, column: str = "keyword") -> DataFrame:
    """Add ``bucket``, the first-character class of each word."""
    return words.withColumn("bucket", initial_bucket(column))


def sample_titles(titles: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """A seeded sample of ``min(n, rows)`` whole titles, without replacement.

    Titles are ordered by the MD5 of ``seed:title``, then by title, and the
    first ``n`` kept.  The result does not depend on partitioning, and the
    top-``n`` is computed per partition before one small merge.
    """
    return titles.orderBy(seeded_order_key("title", seed), F.col("title")).limit(n)


def initial_counts(titles: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Non-stop title word occurrences per first-character class, always 28 rows.

    A word is a stop word when its lower-case form is in the list.
    """
    words = remove_stopwords(title_keywords(titles), stopwords, fold_case=True)
    counts = with_initial_bucket(words).groupBy("bucket").agg(F.count(F.lit(1)).alias("words"))
    labels = bucket_labels(titles.sparkSession)
    return (labels.join(counts, "bucket", "left")
                  .select("position", "bucket", F.coalesce("words", F.lit(0)).alias("words")))


def initial_histogram(titles: DataFrame, stopwords: DataFrame,
                      sample_size: int | None = None, seed: int = 42) -> DataFrame:
    """Each first-character class as a percentage of all counted words.

    ``sample_size`` restricts the input to a seeded sample of titles.  The
    percentage is NULL when no word was counted.
    """
    source = sample_titles(titles, sample_size, seed) if sample_size is not None else titles
    counts = initial_counts(source, stopwords)
    return (counts.select("position", "bucket", "words", share_of_total("words").alias("pct"))
                  .orderBy("position"))


def word_positions(words: DataFrame, positions_of, column: str = "keyword") -> DataFrame:
    """The words at given 1-based positions of the sorted list of occurrences.

    ``positions_of(n)`` receives the number of occurrences and returns the
    wanted positions as ``(split_no, position)`` pairs.  Returns
    ``split_no, boundary``.

    Words are counted and range-partitioned.  The totals of the partitions, one
    number each, tell which partitions hold a wanted position, and only these are
    summed up word by word.
    """
    spark = words.sparkSession
    shared_dir(spark)
    counts = (words.groupBy(F.col(column).alias("keyword")).agg(F.count(F.lit(1)).alias("n"))
                   .repartitionByRange("keyword").withColumn("part", F.spark_partition_id()).checkpoint())
    sizes = sorted(tuple(r) for r in counts.groupBy("part").agg(F.sum("n")).collect())
    wanted = positions_of(sum(size for _, size in sizes))
    inside, before = [], 0
    for part, size in sizes:
        inside += [(part, split_no, position - before) for split_no, position in wanted
                   if before < position <= before + size]
        before += size
    if not inside:
        return spark.createDataFrame([], "split_no int, boundary string")
    # At most one entry per wanted position, carried as a literal.
    targets = F.array(*[F.struct(F.lit(part).alias("part"), F.lit(split_no).alias("split_no"),
                                 F.lit(position).cast("bigint").alias("position"))
                        for part, split_no, position in inside])
    upto = F.sum("n").over(Window.partitionBy("part").orderBy("keyword"))
    here = F.filter(targets, lambda t: (t["part"] == F.col("part")) & (t["position"] <= F.col("upto"))
                    & (t["position"] > F.col("upto") - F.col("n")))
    return (counts.where(F.col("part").isin([part for part, _, _ in inside])).withColumn("upto", upto)
                  .select("keyword", F.explode(here).alias("t"))
                  .select("t.split_no", F.col("keyword").alias("boundary")))


def step_positions(ranges: int):
    """Positions ``i * step`` with ``step = n div ranges + 1``, while ``<= n``."""
    def positions(n: int) -> list[tuple[int, int]]:
        step = n // ranges + 1
        return [(i, i * step) for i in range(1, n // step + 1)]
    return positions


def quantile_positions(ranges: int):
    """Positions ``ceil(i * n / ranges)`` for ``i = 1 .. ranges - 1`` (none if n is 0)."""
    def positions(n: int) -> list[tuple[int, int]]:
        if n == 0:
            return []
        return [(i, max(1, -(-i * n // ranges))) for i in range(1, ranges)]
    return positions


def split_points(titles: DataFrame, ranges: int = 10, sample_size: int | None = 50,
                 seed: int = 42) -> DataFrame:
    """Boundaries of ``ranges`` equal-depth ranges of lower-cased title words.

    Words keep duplicates and stop words.  With ``N`` words and
    ``step = N div ranges + 1``, boundary ``i`` is the word at position
    ``i * step``; boundaries may repeat and there can be fewer than
    ``ranges - 1``.  ``sample_size=None`` uses all titles.
    """
    source = sample_titles(titles, sample_size, seed) if sample_size is not None else titles
    return word_positions(title_keywords(source, lowercase=True), step_positions(ranges))


def approx_split_points(titles: DataFrame, ranges: int = 10) -> DataFrame:
    """Equal-depth boundaries at ``ceil(i * N / ranges)`` over all lower-cased title words.

    The positions are exact, so the result satisfies any rank tolerance.
    """
    return word_positions(title_keywords(titles, lowercase=True), quantile_positions(ranges))


def vocabulary(titles: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Distinct lower-cased title words that are not in the stop list."""
    words = title_keywords(titles, lowercase=True).select("keyword").distinct()
    return remove_stopwords(words, stopwords)


def assign_ranges(words: DataFrame, boundaries: DataFrame, column: str = "keyword") -> DataFrame:
    """Add ``range_id``: the number of boundaries ``<=`` the word (binary order).

    A word equal to a boundary goes to the upper range.  The boundaries are
    at most ``ranges - 1`` rows, so they travel inside the plan as a literal
    array.
    """
    bounds = [r["boundary"] for r in boundaries.orderBy("split_no").collect()]
    if not bounds:
        return words.withColumn("range_id", F.lit(0))
    array = F.array(*[F.lit(b) for b in bounds])
    return words.withColumn(
        "range_id", F.size(F.filter(array, lambda b: b <= F.col(column))).cast("int"))


def sorted_vocabulary(titles: DataFrame, stopwords: DataFrame,
                      boundaries: DataFrame | None = None, ranges: int = 10) -> DataFrame:
    """The vocabulary in total binary order.

    With ``boundaries``, each word gets its ``range_id`` and the rows are
    ordered by range, then word.  Without, Spark range-partitions the words
    into ``ranges`` ordered partitions (sampling the boundaries itself) and
    sorts each, so writing the result gives ``ranges`` files in total order.
    """
    words = vocabulary(titles, stopwords)
    if boundaries is None:
        return words.repartitionByRange(ranges, "keyword").sortWithinPartitions("keyword")
    return assign_ranges(words, boundaries).orderBy("range_id", "keyword")
