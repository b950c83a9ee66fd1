"""Registry of the jobs, reports and streams exposed by the CLI."""

from tallymill.jobs import (
    datasets,
    employee_joins,
    loads,
    movie_rankings,
    upserts,
    word_counts,
)
from tallymill.plans import (
    audits,
    charts,
    estimates,
    exports,
    networks,
    predictions,
    ratings,
    similarity,
    staff,
    tags,
    trends,
    words,
)
from tallymill.streaming import activity, ingest, movies, text

JOBS = (
    word_counts.count_words,
    word_counts.count_words_with_counters,
    word_counts.sort_word_counts,
    word_counts.count_then_sort_words,
    employee_joins.look_up_departments,
    employee_joins.join_unique_employees,
    employee_joins.join_listed_departments,
    movie_rankings.average_movies,
    movie_rankings.rank_movies,
    loads.check_files,
    loads.tabulate_lines,
    loads.ingest_files,
    loads.load_exported_text,
    loads.load_movies,
    loads.load_ratings,
    loads.load_employees,
    loads.list_files,
    loads.take_inventory,
    loads.export_table,
    datasets.publish_rating_dataset,
    datasets.sync_rating_folder,
    upserts.merge_count_files,
    upserts.merge_text_files,
    upserts.start_current_ratings,
    upserts.merge_current_ratings,
    upserts.start_catalog,
    upserts.merge_catalog,
    upserts.merge_employees,
    upserts.start_movie_totals,
    upserts.merge_movie_totals,
)

REPORTS = (
    words.tokenize_documents,
    words.tokenize_text_files,
    words.document_word_counts,
    words.classified_word_counts,
    words.classified_vocabulary,
    words.document_class_totals,
    words.words_by_frequency,
    words.most_frequent_words,
    words.earlier_counts_by_line,
    words.earlier_word_totals,
    words.token_class_counts_by_source,
    words.top_words_per_language,
    words.word_frequency_spectrum,
    words.inverted_word_index,
    words.word_pair_counts,
    words.file_keywords_tfidf,
    words.word_share_shift,
    staff.employee_key_fields,
    staff.current_employees,
    staff.department_and_employee_records,
    staff.employees_with_department_names,
    staff.department_members,
    staff.employees_of_listed_departments,
    staff.department_roster,
    staff.department_headcount,
    staff.hires_by_department_year,
    staff.employee_department_history,
    staff.department_transfers,
    staff.department_headcount_history,
    audits.input_validation_report,
    audits.rejected_lines,
    audits.raw_rating_fields,
    audits.department_key_audit,
    audits.movie_key_audit,
    audits.key_repair_suggestions,
    audits.shared_title_audit,
    audits.hot_key_report,
    audits.late_rating_report,
    exports.export_catalog_lines,
    exports.export_tag_lines,
    ratings.tagged_union_movie_inputs,
    ratings.latest_rating_per_user_movie,
    ratings.user_averages,
    ratings.catalog_averages,
    ratings.movie_averages_with_orphans,
    ratings.user_rating_history,
    ratings.user_rating_history_pages,
    ratings.movie_rating_distribution,
    ratings.movie_running_average,
    ratings.genre_decade_averages,
    ratings.user_rating_profile,
    charts.top_rated_movies,
    charts.top_distinct_averages,
    charts.top_rated_weighted,
    charts.top_rated_per_genre,
    charts.top_rated_per_year,
    trends.user_retention_cohorts,
    trends.rating_revisions,
    trends.rating_surges,
    tags.tags_in_time_order,
    tags.top_tag_words_per_genre,
    tags.top_tags_per_movie,
    tags.rating_at_tag_time,
    similarity.similar_movies,
    similarity.co_liked_recommendations,
    similarity.co_liked_movie_rules,
    similarity.similar_users,
    estimates.approx_vocabulary_size,
    estimates.approx_frequent_words,
    estimates.approx_distinct_raters,
    estimates.approx_rating_percentiles,
    estimates.sample_ratings_per_movie,
    networks.bias_adjusted_movie_scores,
    networks.movie_pagerank,
    networks.dense_rating_core,
    networks.duplicate_movie_groups,
    predictions.predict_ratings,
    predictions.rating_prediction_error,
    predictions.recommend_movies,
    predictions.recommendation_quality,
    predictions.user_taste_clusters,
    predictions.predict_genre_from_tags,
    predictions.text_topics,
    predictions.similar_words,
)

STREAMS = (
    text.keep_word_counts,
    ingest.keep_named_employees,
    ingest.keep_distinct_ratings,
    movies.keep_top_rated,
    movies.keep_weekly_charts,
    movies.keep_current_averages,
    activity.keep_rating_sessions,
    activity.keep_tag_rating_pairs,
)
