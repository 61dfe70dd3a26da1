"""Secrets in texts: single patterns, and credentials whose parts lie close together.

Three patterns are strong enough alone: assigned secrets, access keys and long hex
strings.  Identifiers, random-looking strings and endpoints are weak: each is common in
harmless text.  A weak part is reported only if the parts that make it a credential lie
within ``REACH`` characters of it.  This is an interval join of the parts of a text: of
all parts of a kind, the nearest on either side decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.llm.common import read_table

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Patterns by kind, in the order in which spans of one start are listed.
STRONG = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
WEAK = {
    "id": r"""(?i)\b(?:client_?id|access_?key_?id|user_?name|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{24,}",
    "endpoint": r"""\b[a-z]{2,12}://[^\x20\x09-\x0D"'<>]+"""}
KINDS = [*STRONG, *WEAK]
#: An assigned value must be this long.
LEAST_VALUE = 12
REACH = 200


def _hits(text: Column, kind: str, pattern: str) -> Column:
    """The matches of ``pattern`` in order, each with the length of the text between it and the one before."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("hit"))
    strong_enough = (lambda x: F.length(F.regexp_extract(x["hit"], pattern, 2)) >= LEAST_VALUE
                     ) if kind == "assign" else lambda x: F.lit(True)
    found = F.transform(pairs, lambda x, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("place"), F.length(x["gap"]).cast("long").alias("gap"),
        F.length(x["hit"]).cast("long").alias("size"), strong_enough(x).alias("counts")))
    return F.when(text.rlike(pattern), found)


def find_secrets(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``id`` and ``spans`` for every row: an array of ``start, kind, end, name`` in order.

    Positions are in characters, ends exclusive.  Kinds ``assign``, ``access`` and
    ``hex`` hold all leftmost non-overlapping matches of their patterns; ``id``,
    ``secret`` and ``endpoint`` only those that overlap none of the former and have company:
    an identifier a secret, a secret an identifier, and an endpoint both.  Null and empty texts have no spans.  Every row is
    searched by itself, so repeated rows give repeated results.
    """
    text = F.coalesce("text", F.lit(""))
    every = F.flatten(F.array_compact(F.array(*(_hits(text, k, p) for k, p in (STRONG | WEAK).items()))))
    parts = (docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), every.alias("parts"))
             .select("id", "row", F.explode_outer("parts").alias("p")).select("id", "row", "p.*"))
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    spans = (parts.withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far))
             .withColumn("start", F.col("end") - F.col("size"))
             .withColumn("counts", F.col("counts") & F.col("size").isNotNull()))

    kind = lambda *names: F.col("kind").isin([KINDS.index(n) for n in names])
    in_order = Window.partitionBy("row").orderBy("start", "kind")
    backwards = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind"))
    others = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("inside", F.coalesce(F.col("start") < F.max(F.when(
        F.col("counts") & kind(*STRONG), F.col("end"))).over(others(in_order)), F.lit(False)))
    valid = F.col("counts") & (kind(*STRONG) | ~F.col("inside"))
    near = lambda *names: F.coalesce(
        F.col("start") - F.max(F.when(valid & kind(*names), F.col("end"))).over(others(in_order)) <= REACH, F.lit(False)
    ) | F.coalesce(F.min(F.when(valid & kind(*names), F.col("start"))).over(others(backwards)) - F.col("end") <= REACH, F.lit(False))
    spans = (spans.withColumn("has_id", near("access", "id")).withColumn("has_secret", near("assign", "hex", "secret"))
             .withColumn("reported", valid & (
                 kind(*STRONG) | kind("secret") & F.col("has_id") | kind("id") & F.col("has_secret")
                 | kind("endpoint") & F.col("has_id") & F.col("has_secret"))))
    names = F.array(*map(F.lit, KINDS))
    return spans.groupBy("row", "id").agg(F.array_sort(F.collect_list(F.when(F.col("reported"), F.struct(
        "start", "kind", "end", names[F.col("kind")].alias("name"))))).alias("spans")).select("id", "spans")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the strong spans, and all spans as text."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["name"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda x: F.concat_ws(":", x["name"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    strong = F.filter("spans", lambda x: x["kind"] < len(STRONG))
    return found.select(F.col("id").alias("doc_id"), *map(count, STRONG),
                        F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
