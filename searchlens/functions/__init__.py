"""Column expressions used by every job."""

from searchlens.functions.parse import (
    format_time,
    is_blank,
    is_header,
    parse_time,
    parsed_log_columns,
    strip_carriage_return,
)
from searchlens.functions.text import (
    article_id,
    date_part,
    hour_index,
    hour_start,
    initial_bucket,
    md5_hex,
    normalised_query,
    posting_id,
    query_words,
    seeded_order_key,
    split_words,
    title_text,
    title_words,
    url_host,
)

__all__ = [
    "article_id", "date_part", "format_time", "hour_index", "hour_start", "initial_bucket",
    "is_blank", "is_header", "md5_hex", "normalised_query", "parse_time", "parsed_log_columns",
    "posting_id", "query_words", "seeded_order_key", "split_words", "strip_carriage_return",
    "title_text", "title_words", "url_host",
]
