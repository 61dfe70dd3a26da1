"""Whole jobs over a folder of tables, each a function ``(spark, data_dir) -> DataFrame``.

``JOBS`` names every job for the command-line runner (``python -m searchlens``).
"""

from __future__ import annotations

from searchlens.plans import coverage, gains, graphs, index, ingest, keywords, logs, sessions, sketches, titles

JOBS = {
    job.__name__: job
    for job in [
        logs.daily_search_counts, logs.search_outcome_shares, logs.popular_urls,
        logs.daily_outcome_shares, logs.click_rank_distribution, logs.hourly_search_profile,
        logs.daily_active_users, logs.query_length_distribution, logs.duplicate_log_rows,
        logs.dedupe_search_log, logs.url_click_stats, logs.host_popularity,
        logs.query_url_click_pairs, logs.host_daily_clicks, logs.user_activity_summary, logs.new_users_per_day,
        logs.robot_users, logs.top_queries, logs.query_prefix_completions,
        logs.partition_search_log_by_day, logs.export_search_log_tsv,
        keywords.keyword_counts, keywords.top_keywords, keywords.ranked_keyword_file,
        keywords.keyword_daily_counts, keywords.trending_keywords,
        keywords.keyword_pair_cooccurrence, keywords.user_top_keywords,
        keywords.approx_heavy_hitter_keywords,
        titles.initial_letter_histogram, titles.initial_letter_histogram_sample,
        titles.initial_letter_histogram_sample_50,
        titles.range_split_points, titles.range_split_points_all_titles,
        titles.approx_range_split_points, titles.title_vocabulary, titles.sorted_title_vocabulary,
        titles.stop_word_list, titles.title_case_collisions,
        index.build_content_table, index.build_keyword_index, index.build_folded_keyword_index,
        index.keyword_posting_lists, index.lookup_keyword, index.answer_lookup_requests,
        index.popular_keyword_lookup_draws, index.load_title_batches, index.update_keyword_index,
        index.conjunctive_title_search, index.top_keyword_article_counts,
        index.lookup_hit_rate_per_day,
        coverage.resolvable_searches, coverage.resolvable_search_share,
        coverage.daily_resolvable_share, coverage.match_query_words, coverage.unresolvable_top_keywords,
        ingest.ingest_log_lines, ingest.log_line_quality_report, ingest.merge_new_log_lines,
        sessions.user_sessions, sessions.session_length_distribution,
        sessions.query_reformulations, sessions.session_abandonment, sessions.related_searches,
        logs.weekly_user_retention, index.ranked_title_search,
        gains.title_load_gains, gains.update_daily_report, sketches.url_users_by_period,
        graphs.query_clusters_by_shared_clicks, graphs.url_rank_by_coclick,
        sketches.approx_daily_active_users, sketches.approx_popular_urls,
        
        
        
    ]
}
