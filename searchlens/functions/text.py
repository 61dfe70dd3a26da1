"""Column expressions for words, titles, hashes and URLs.

All of them are Spark built-ins, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Separators between words: queries are split at single spaces, titles at
# underscores.  Lines of raw log files are split at tabs.
QUERY_SEPARATOR = " "
TITLE_SEPARATOR = "_"
FIELD_SEPARATOR = "\t"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(text: ColumnOrName, separator: str, lowercase: bool = False) -> Column:
    """Split at every separator and drop empty pieces (leading, doubled, trailing).

    ``lowercase`` applies the Unicode default lower-case mapping first.  A null
    text gives a null array, which ``explode`` turns into no rows.
    """
    value = _col(text)
    if lowercase:
        value = F.lower(value)
    return F.array_remove(F.split(value, re.escape(separator), -1), "")


def query_words(query: ColumnOrName = "query", lowercase: bool = False) -> Column:
    """Words of a search query: split at single spaces, empty pieces dropped.

    Case, accents and punctuation are kept, so ``Fox``, ``fox`` and ``"fox``
    are three different words.
    """
    return split_words(query, QUERY_SEPARATOR, lowercase)


def title_words(title: ColumnOrName = "title", lowercase: bool = False) -> Column:
    """Words of an article title: split at ``_``, empty pieces dropped.

    Brackets stay part of the word, so ``(film)`` is a word.
    """
    return split_words(title, TITLE_SEPARATOR, lowercase)


def title_text(raw: ColumnOrName = "title") -> Column:
    """The title proper: the text of a title line before any tab."""
    return F.substring_index(_col(raw), FIELD_SEPARATOR, 1)


def md5_hex(value: ColumnOrName) -> Column:
    """32-character lower-case hex MD5 of the UTF-8 bytes of a string."""
    return F.md5(_col(value))


def article_id(title: ColumnOrName = "title") -> Column:
    """Identifier of an article: MD5 of its unchanged title."""
    return md5_hex(title)


def posting_id(keyword: ColumnOrName = "keyword", article: ColumnOrName = "article_id") -> Column:
    """Row key of an index posting: MD5 of ``keyword,article_id``."""
    return md5_hex(F.concat(_col(keyword), F.lit(","), _col(article)))


def seeded_order_key(value: ColumnOrName, seed: int) -> Column:
    """Deterministic pseudo-random sort key: MD5 of ``seed:value``.

    Sorting by it gives a reproducible sample that does not depend on how the
    input is split into partitions.
    """
    return md5_hex(F.concat(F.lit(f"{seed}:"), _col(value)))


def normalised_query(query: ColumnOrName = "query") -> Column:
    """Lower case, leading and trailing spaces removed, runs of spaces made one."""
    return F.regexp_replace(F.trim(F.lower(_col(query))), " +", " ")


def initial_bucket(word: ColumnOrName = "keyword") -> Column:
    """First-character class of a word.

    An ASCII letter of either case gives the upper-case letter plus ``*``
    (``A*`` .. ``Z*``), an ASCII digit gives ``0...9`` and anything else
    (accented or Greek letters, punctuation) gives ``other``.
    """
    first = F.substring(_col(word), 1, 1)
    return (F.when(first.rlike("^[A-Za-z]$"), F.concat(F.upper(first), F.lit("*")))
             .when(first.rlike("^[0-9]$"), F.lit(DIGIT_BUCKET))
             .otherwise(F.lit(OTHER_BUCKET)))


# Labels of the two non-letter classes of the first-character histogram.
DIGIT_BUCKET = "0...9"
OTHER_BUCKET = "other"


def url_host(url: ColumnOrName = "click_url") -> Column:
    """Host of a clicked URL, merging spellings of the same host.

    A leading ``http://`` or ``https://`` (any case) is removed, the rest is
    cut before the first ``/`` and lower-cased, then one leading ``www.`` is
    removed.
    """
    rest = F.regexp_replace(_col(url), "^(?i)https?://", "")
    host = F.lower(F.substring_index(rest, "/", 1))
    return F.regexp_replace(host, r"^www\.", "")


def date_part(ts: ColumnOrName = "query_time") -> Column:
    """Calendar date of a zone-less timestamp, with no time-zone shift."""
    return F.to_date(_col(ts))


def hour_start(ts: ColumnOrName = "query_time") -> Column:
    """Start of the clock hour of a zone-less timestamp, without any zone."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def hour_index(ts: ColumnOrName = "query_time") -> Column:
    """Hours since 1970-01-01 00:00 of a zone-less timestamp (an int key)."""
    t = _col(ts)
    return F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")) * 24 + F.hour(t)
