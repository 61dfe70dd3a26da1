"""URL filtering by a rule list, extended with rules mined from the URLs it already judges.

The list decides every URL that one of its rules fits.  Those verdicts are labels:
FP-growth finds the combinations of URL tokens that come with a block often and
reliably enough, and these combinations judge the URLs that the list leaves open.
Open URLs count against a combination, so that what only the list's own choice of
hosts suggests (all it says of a folder may be one host's) blocks nobody else.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.common import cut, read_table

#: ``host suffix/path prefix`` and verdict; the longest rule that fits wins.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
         "net/es/": "block", "net/fr/": "block"}
#: Share of all URLs a blocked combination must occur in, and share of its URLs that must be blocked.
LEAST_SUPPORT = 0.005
LEAST_CONFIDENCE = 0.8
BLOCKED = "verdict=block"


def with_host_and_path(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with ``host`` (A-Z in lower case) and ``path``, both empty without a ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (urls.withColumn("host", F.coalesce(
                F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), upper, lower), F.lit("")))
            .withColumn("path", F.coalesce(F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1), F.lit(""))))


def listed_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the last that fits is the longest
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens() -> Column:
    """What a URL is judged by: a fixed set of named parts, those it has, each at most once.

    They are few by design, so even a URL that fills a third of the table gives
    few combinations.
    """
    labels, folders = F.split("host", r"\."), F.split("path", "/")
    part = lambda name, value: F.when(F.coalesce(F.length(value), F.lit(0)) > 0, F.concat(F.lit(name + "="), value))
    return F.array_compact(F.array(
        part("top", F.try_element_at(labels, F.lit(-1))),
        part("domain", F.try_element_at(labels, F.lit(-2))),
        part("site", F.try_element_at(labels, F.lit(-3))),
        part("service", F.when(F.size(labels) > 3, F.try_element_at(labels, F.lit(1)))),
        part("folder", F.try_element_at(folders, F.lit(2))),
        part("ending", F.regexp_extract("path", r"\.([A-Za-z0-9]+)$", 1))))


def mine_block_rules(labelled: DataFrame, support: float = LEAST_SUPPORT,
                     confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Token combinations that imply a block: ``rule_id, tokens, n_tokens, confidence, support``.

    ``labelled`` has ``tokens`` and ``blocked``.  A rule is pruned if fewer of its
    tokens already imply a block, as those match all that it matches.
    """
    spark = labelled.sparkSession
    items = F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(
        labelled.select(items.alias("items")))
    found = cut(model.associationRules.where(F.array_contains("consequent", BLOCKED)).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", "support")
        .withColumn("rule_id", F.xxhash64("tokens")).withColumn("n_tokens", F.size("tokens")))
    # A shorter rule inside a longer one shares its tokens: count them through the same inverted index.
    index = found.select("rule_id", "n_tokens", F.explode("tokens").alias("token"))
    inside = (index.alias("s").join(index.alias("l"), "token").where(F.col("s.n_tokens") < F.col("l.n_tokens"))
              .groupBy(F.col("l.rule_id").alias("rule_id"), F.col("s.rule_id").alias("short"), "s.n_tokens")
              .count().where(F.col("count") == F.col("n_tokens")).select("rule_id").distinct())
    return found.join(inside, "rule_id", "left_anti")


def filter_urls(pages: DataFrame, rules: dict[str, str] | None = None, id_column: str = "page_id") -> DataFrame:
    """``id, host, path, rule, verdict`` and ``mined_rule`` for every row of ``pages``.

    URLs that a listed rule fits get its verdict.  All others are blocked if they
    hold every token of a mined rule (the one of highest confidence is named), else
    allowed.  A null URL, or one without ``://``, has an empty host and path and is
    allowed.  Repeated rows are judged alike.
    """
    rules = RULES if rules is None else rules
    verdict_of = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None)
    parts = with_host_and_path(pages.select(id_column, "url")).withColumn("rule", listed_rule(rules))
    judged = parts.withColumn("listed", F.when(F.col("rule").isNotNull(), verdict_of[F.col("rule")])
                              if rules else F.lit(None).cast("string")).withColumn("tokens", url_tokens())
    mined = mine_block_rules(judged.select(
        "tokens", F.coalesce(F.col("listed") == "block", F.lit(False)).alias("blocked")))
    # Inverted index: a distinct combination meets the rules of each of its tokens, and fits those it meets in full.
    index = mined.select("rule_id", "n_tokens", "confidence", F.explode("tokens").alias("token"))
    combinations = judged.where(F.col("listed").isNull()).select("tokens").distinct()
    fitting = (combinations.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
               .groupBy("tokens", "rule_id", "n_tokens", "confidence").count()
               .where(F.col("count") == F.col("n_tokens"))
               .groupBy("tokens").agg(F.max(F.struct("confidence", "rule_id")).alias("best"))
               .select(F.col("tokens").alias("of"), F.col("best.rule_id").alias("rule_id"))
               .join(mined.select("rule_id", F.array_join("tokens", " ").alias("mined_rule")), "rule_id"))
    return judged.join(fitting, F.col("listed").isNull() & (F.col("tokens") == F.col("of")), "left").select(
        id_column, "host", "path", "rule",
        F.coalesce("listed", F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        "mined_rule")


def judged_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page URL with the verdict of the rule list, or of the mined rules where the list is silent."""
    return filter_urls(read_table(spark, data_dir, "pages"))
