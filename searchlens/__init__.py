"""Search-log analytics and article-title indexing on Apache Spark.

The library reads a web-search log, an article-title dump and a stop-word
list, and computes search volume, click outcomes, popular URLs and keywords,
first-letter histograms, equal-depth word ranges, a sorted vocabulary, the
share of searches that article titles can answer, and an inverted keyword
index stored as Parquet.  Every job is a DataFrame plan of Spark built-ins
(the heavy-hitter pre-filter adds one per-partition pandas step); Catalyst
and adaptive execution choose the physical strategy.

Layout:

* ``functions``  column expressions (tokenising, hashing, parsing)
* ``sources``    readers and writers (tables, raw log text, TSV, keyed tables)
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      whole jobs over a folder of tables, one per published result
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
