"""Readers and writers: input tables, raw log text, TSV files and keyed tables."""
from searchlens.sources.rawlog import (
    LINE_ISSUES,
    drop_header,
    line_issue,
    parse_log_lines,
    read_log_text,
    read_search_log,
)
from searchlens.sources.tables import (
    LOG_COLUMNS,
    SEARCH_LOG_SCHEMA,
    clean_titles,
    log_lines,
    lookup_requests,
    raw_titles,
    read_stopwords,
    read_table,
    read_titles,
    search_log,
    stop_word_set,
    stop_words,
    stream_source_path,
    table_path,
    title_loads,
    titles,
)
from searchlens.sources.tsv import read_tsv, tsv_lines, write_tsv

__all__ = [
    "LINE_ISSUES", "LOG_COLUMNS", "SEARCH_LOG_SCHEMA", "clean_titles", "drop_header",
    "line_issue", "read_search_log", "read_stopwords", "read_titles",
    "log_lines", "lookup_requests", "parse_log_lines", "raw_titles",
    "read_log_text", "read_table", "read_tsv", "search_log", "stop_word_set",
    "stop_words", "stream_source_path", "table_path", "title_loads", "titles", "tsv_lines",
    "write_tsv",
]
