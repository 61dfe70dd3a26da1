"""Mixing sources to target weights, by an exact cut in a random order of documents.

Each document gets a key from a hash of its id and text.  Sorted by that key, a source's
documents stand in random order, and a running sum of their sizes tells where
the source's budget ends.  The sum is built from range totals, so no task ever
holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.llm.common import cut, read_table

WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MOST_EPOCHS = 3
#: Documents summed up one by one within a key range.
RANGE_ROWS = 2_000
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of a text column, 0 for null: the gaps between words, counted after squeezing them."""
    squeezed = F.btrim(F.translate(text, "\t\n\x0b\x0c\r", "     "))
    return F.when(F.coalesce(F.length(squeezed), F.lit(0)) == 0, 0).otherwise(
        F.regexp_count(squeezed, F.lit(" +")) + 1).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``sizes``, one row per ``source`` with its ``source_size``, and the ``target`` of each.

    Sources in code-point order, null last, take the weights in turn and share
    the total of all sizes.  A source stops at ``most_epochs`` times its own
    size, and the others share the excess by weight.  That is one common level,
    ``target = min(cap, weight * level)``: with the sources ordered by cap per
    weight, the level is found from running sums.  The table has one row per
    source, a hand-kept list, so its windows stay small.
    """
    listed = F.array(*map(F.lit, weights))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    up_to = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    capped_before = F.coalesce(F.sum("cap").over(up_to), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(up_to), F.lit(0))
    level = (F.sum("source_size").over(everything) - capped_before) / weight_left
    return (sizes
            .withColumn("weight", F.element_at(listed, (place % len(weights) + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * most_epochs)
            .withColumn("level", level)
            # Sources up to the first that the level leaves below its cap are capped.
            .withColumn("level", F.min(F.when(F.col("weight") * F.col("level") <= F.col("cap"), F.struct(
                F.col("cap") / F.col("weight"), "level"))).over(everything)["level"])
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")))
            .drop("weight", "cap", "level"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS,
                whole_documents: bool = False) -> DataFrame:
    """How many words of each document the mix takes: ``doc_id, size, source_size, target, taken``.

    A source is taken as often in full as its target allows.  The rest of its
    budget goes to its documents in order of their random keys, and the one at
    the border gives just the words still missing.  With ``whole_documents`` that
    one is taken in full if at least half of it fits, else not at all.

    Null and empty texts have size 0 and give nothing.  Documents without a
    source form one of their own.  The order depends on ids and texts alone, so reruns
    agree; rows equal in both share a key.
    """
    return _shares(docs, weights, most_epochs, whole_documents)


def mixed_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """The rows of ``docs``, whole, each as often as the mix takes it.

    Every row is judged by itself, also where ids are null or repeat.  ``docs``
    is read twice, so it should be stored.
    """
    shares = _shares(docs, weights, most_epochs, True, docs.columns)
    copies = F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))
    return shares.where("taken > 0").select("document", F.explode(copies)).select("document.*")


def _shares(docs: DataFrame, weights: tuple[int, ...], most_epochs: int, whole_documents: bool,
            carried: list[str] | None = None) -> DataFrame:
    """The result of ``mix_sources``; columns of ``docs`` named in ``carried`` follow as a struct ``document``."""
    measures = ["doc_id", "source", word_count().alias("size"), F.xxhash64(F.lit("mix"), "doc_id", "text").alias("key")]
    rows = cut(docs.select(*measures))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    # Each source's key space falls into equal ranges, as many as keep one near RANGE_ROWS rows.
    plan = cut(source_targets(sizes, weights, most_epochs).select(
        F.col("source").alias("of"), "source_size", "target", F.ceil(F.col("n_docs") / RANGE_ROWS).alias("n_ranges"),
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("source_no")))
    share = (F.shiftrightunsigned("key", 1) / F.lit(float(1 << 63)))
    ranged = lambda df: df.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "range", F.least(F.floor(share * F.col("n_ranges")), F.col("n_ranges") - 1))
    totals = ranged(rows).groupBy("source_no", "range").agg(F.sum("size").alias("range_size"))
    ahead = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("source_no", "range", F.coalesce(F.sum("range_size").over(ahead), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_no", "range").orderBy(
        F.shiftrightunsigned("key", 1), "key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    left = F.col("budget") - F.col("offset") - F.col("before")
    part = (F.when(2 * left >= F.col("size"), F.col("size")).otherwise(0) if whole_documents
            else F.greatest(F.lit(0), F.least(F.col("size"), left)))
    # What is carried can be large: it is read again here instead of being stored with the measures.
    return (ranged(docs.select(*measures, F.struct(*carried).alias("document")) if carried else rows)
            .withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(offsets, ["source_no", "range"])
            .withColumn("epochs", epochs).withColumn("budget", budget)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + part).cast("long").alias("taken"),
                    *(["document"] if carried else [])))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of every document in a mix of all sources weighing 5, 2, 1 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents"))
