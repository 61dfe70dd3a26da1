"""Graph jobs over clicks: query clusters and a random-walk URL rank.

Both are iterative DataFrame plans.  Each iteration's result is checkpointed
to the shared checkpoint folder, which cuts the lineage (so plans stay small)
and lets a lost executor's work be read back rather than recomputed from the
first iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.text import hour_index
from searchlens.operators.sessions import with_previous
from searchlens.session import shared_dir


# Iteration steps join by hashing the smaller side per partition after a shuffle: no
# broadcast job per step, and no size limit on the number of URLs.
JOIN_HINT = "shuffle_hash"

# Links held by one partition of the cached link tables of the iterative
# jobs: they use the cluster's default parallelism, or more partitions for a
# larger graph.
LINKS_PER_PARTITION = 2_000_000
# A URL with more links than this is split, so that its links don't fill a
# partition alone.  There are at most four such URLs for each partition.
BUSY = LINKS_PER_PARTITION // 4


def query_clusters(log: DataFrame) -> DataFrame:
    """Connected components of the query-URL click graph, labelled by their smallest query.

    Nodes are exact query strings and exact URLs; each click row links its
    query to its URL.  Each round, labels flow along edges (query to URL to
    query) as a running minimum, and then every query also takes the label
    of its label ("pointer jumping").  A label is always a query of the same
    component and never grows, so the rounds end, with every query labelled
    by its component's smallest query, once no label changes; pointer
    jumping makes that take a number of rounds logarithmic in the length of
    the longest chain instead of linear.  Queries are never paired with each
    other directly, so a popular URL costs one aggregation per round, not a
    quadratic number of pairs.

    Queries are numbered once in binary order (a global sort, then
    increasing ids; checkpointed, so a retried task cannot renumber them),
    and the rounds carry these numbers: minimum of a long is a hash
    aggregate and a small shuffle, where a string would need a sort.
    """
    spark = log.sparkSession
    shared_dir(spark)
    edges = (log.where(F.col("query").isNotNull() & F.col("click_url").isNotNull())
                .select("query", "click_url").distinct())
    ids = (edges.select("query").distinct().orderBy("query")
                .withColumn("qid", F.monotonically_increasing_id()).checkpoint())
    links = split_busy_urls(edges.join(ids, "query").select("qid", "click_url").checkpoint()).checkpoint()
    # Two cached copies of the links, partitioned by query and by URL: a
    # round then shuffles only labels and pre-aggregated minima, never the
    # links themselves.  A lost cached partition is rebuilt from the checkpoint.
    parts = max(spark.sparkContext.defaultParallelism, -(-links.count() // LINKS_PER_PARTITION))
    by_query = links.repartition(parts, "qid").persist(StorageLevel.MEMORY_AND_DISK)
    by_url = links.repartition(parts, "click_url").persist(StorageLevel.MEMORY_AND_DISK)
    labels = ids.select("qid", F.col("qid").alias("label"))
    while True:
        url_labels = (by_query.join(labels.hint(JOIN_HINT), "qid")
                              .groupBy("click_url").agg(F.min("label").alias("label")))
        spread = (by_url.join(url_labels.hint(JOIN_HINT), "click_url")
                        .groupBy("qid").agg(F.min("label").alias("label")))
        parents = spread.select(F.col("qid").alias("label"), F.col("label").alias("parent"))
        new_labels = (spread.join(parents, "label", "left")
                            .select("qid", F.least("label", F.coalesce("parent", "label")).alias("label"))
                            .checkpoint())
        changed = (new_labels.join(labels.withColumnRenamed("label", "old"), "qid")
                             .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new_labels
        if changed == 0:
            break
    by_query.unpersist()
    by_url.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_queries"))
    names = ids.select(F.col("qid").alias("label"), F.col("query").alias("cluster_id"))
    # One row per cluster first, so the queries of a giant cluster meet its label in one join only.
    return (labels.join(sizes.join(names, "label"), "label").join(ids, "qid")
                  .select("query", "cluster_id", "cluster_queries"))


def split_busy_urls(links: DataFrame) -> DataFrame:
    """``links`` (``qid, click_url``) with every URL of many queries cut into parts of about ``BUSY`` of them.

    Each part is named as a URL of its own and also holds the URL's smallest query, which
    keeps the parts in one cluster.
    """
    busy = links.groupBy("click_url").agg(F.count("*").alias("n"), F.min("qid").alias("first")).where(
        F.col("n") > BUSY).withColumn("parts", F.ceil(F.col("n") / BUSY).cast("int"))
    name = lambda part: F.concat_ws("|", part.cast("string"), "click_url")
    part = F.pmod(F.xxhash64("qid"), F.col("parts")).cast("int")
    spread = links.join(busy, "click_url", "left").select(
        "qid", F.when(F.col("parts").isNull(), name(F.lit(""))).otherwise(name(part)).alias("click_url"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return spread.union(busy.withColumn("part", every).select("first", name(F.col("part")))).distinct()


def click_transitions(log: DataFrame) -> DataFrame:
    """Weighted edges between consecutive different URLs clicked by one user.

    Click rows with a time are ordered per user by time, URL and rank; each
    step to a different URL adds 1 to the edge weight.  Rows equal in user,
    time and URL are consecutive in that order and never make a step, so
    they are collapsed first (the rank then no longer matters).
    """
    rows = (log.where(F.col("click_url").isNotNull() & F.col("query_time").isNotNull())
               .select("anon_id", "query_time", "click_url").distinct()
               .withColumn("_chunk", hour_index("query_time"))
               .checkpoint())
    rows = with_previous(rows, "anon_id", ["query_time", "click_url"], ["click_url"])
    steps = rows.where(F.col("prev_click_url").isNotNull()
                       & (F.col("prev_click_url") != F.col("click_url")))
    return (steps.groupBy(F.col("prev_click_url").alias("src"), F.col("click_url").alias("dst"))
                 .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def url_rank(log: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
             check_every: int = 5) -> DataFrame:
    """Stationary PageRank of clicked URLs over the click-transition graph.

    A walker follows an out-edge with probability proportional to its
    weight, otherwise (or from a URL without out-edges) jumps to a uniformly
    chosen URL.  Scores sum to 1.

    Because walkers leave URLs without out-edges by the same uniform jump as
    the teleport, the stationary vector is the solution of
    ``x = (1 - d) / n + d * P x`` (``P`` holding only the real edges),
    scaled to sum 1.  That iteration needs no global sum per step, so steps
    are chained lazily, ``check_every`` at a time, as plain joins and
    aggregations; after each block the scores are checkpointed and the loop
    stops once the block changed them by less than ``tolerance`` (L1).  Each
    step shrinks the error by ``damping``, so any damping below 1 gets there.

    What lingers is mostly the part that shrinks by just ``damping`` a step: walks
    that never leave a small circle of URLs.  Every few blocks that part is worked out
    from the block's first and last scores and removed at once, which halves the
    number of steps.  It may enlarge other parts of the error, so there are always
    enough blocks in between to make up for that.
    Blocks are kept short because planning a long chain of steps over cached
    inputs costs more than the extra checkpoints.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark = log.sparkSession
    shared_dir(spark)
    nodes = (log.where(F.col("click_url").isNotNull() & F.col("query_time").isNotNull())
                .select(F.col("click_url").alias("node")).distinct().checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("click_url"), F.lit(0.0).alias("score"))
    edges = click_transitions(log)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"), (F.count("*") > BUSY).alias("busy"))
    links = (edges.join(out_weight, "src")
                  .select("src", "dst", (F.lit(damping) * F.col("weight") / F.col("out")).alias("p"), "busy")
                  .checkpoint())
    # Links of URLs with very many successors stay spread over all partitions.  These URLs are
    # few, so their scores go to the links instead.
    busy_links = links.where("busy").drop("busy")
    busy_urls = None if busy_links.isEmpty() else busy_links.select(F.col("src").alias("node")).distinct().checkpoint()
    links = links.where("not busy").drop("busy")
    # Checkpoints do not remember how rows are partitioned, so the links are
    # hash-partitioned by source (and the nodes by node) once and cached:
    # a step then joins them with the scores without shuffling either, and
    # shuffles only the flow summed into each destination.  A lost cached
    # partition is rebuilt from the checkpoint.
    parts = max(spark.sparkContext.defaultParallelism, -(-links.count() // LINKS_PER_PARTITION))
    links = links.repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    nodes = nodes.repartition(parts, "node").persist(StorageLevel.MEMORY_AND_DISK)
    jump = F.lit((1.0 - damping) / n)

    def step(scores: DataFrame) -> DataFrame:
        shares = links.join(scores.withColumnRenamed("node", "src").hint(JOIN_HINT), "src")
        if busy_urls is not None:
            of_busy = scores.join(F.broadcast(busy_urls), "node", "left_semi").withColumnRenamed("node", "src")
            shares = shares.unionByName(busy_links.join(F.broadcast(of_busy), "src"))
        flow = (shares.groupBy(F.col("dst").alias("node"))
                     .agg(F.sum(F.col("p") * F.col("score")).alias("inflow")))
        return nodes.join(flow.hint(JOIN_HINT), "node", "left").select(
            "node", (jump + F.coalesce("inflow", F.lit(0.0))).alias("score"))

    shrink = damping ** check_every
    blocks_between = 1
    while 2 * shrink ** blocks_between / (1 - shrink) > 0.75:
        blocks_between += 1
    scores = nodes.select("node", jump.alias("score"))
    for block in count(1):
        start = scores
        for _ in range(check_every):
            scores = step(scores)
        scores = scores.checkpoint()
        both = scores.join(start.withColumnRenamed("score", "old"), "node")
        delta = both.agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0]
        if delta is not None and delta < tolerance:
            break
        if block % blocks_between == 0:
            scores = both.select("node", ((F.col("score") - shrink * F.col("old")) / (1 - shrink)).alias("score")).checkpoint()
    links.unpersist()
    nodes.unpersist()
    total = scores.agg(F.sum("score")).scalar()
    return scores.select(F.col("node").alias("click_url"), (F.col("score") / total).alias("score"))
