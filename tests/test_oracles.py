"""Every job with reference SQL, compared with DuckDB on the smallest tables and on the table copy
with nulls, repeated rows and repeated keys."""

import os

import pytest

from corvid.plans import languages, messages, qa, storage, time_use, words
from corvid.sources.postings import TYPED_POSTINGS_SQL
from tests.oracle import compare, duck

JOBS = [
    (qa.ingest_postings, TYPED_POSTINGS_SQL), (qa.preview_postings, qa.PREVIEW_POSTINGS_SQL),
    (qa.post_lines_rejected, qa.POST_LINES_REJECTED_SQL),
    (languages.wiki_lines_rejected, languages.WIKI_LINES_REJECTED_SQL),
    (time_use.survey_lines_rejected, time_use.SURVEY_LINES_REJECTED_SQL),
    (messages.tweet_lines_rejected, messages.TWEET_LINES_REJECTED_SQL),
    (qa.drop_null_postings, qa.DROP_NULL_POSTINGS_SQL), (qa.fill_null_postings, qa.FILL_NULL_POSTINGS_SQL),
    (qa.join_questions_answers, qa.QUESTION_ANSWER_PAIRS_SQL), (qa.high_score, qa.HIGH_SCORE_SQL),
    (qa.best_answer_per_question, qa.BEST_ANSWER_SQL),
    (qa.answers_ranked_per_question, qa.RANKED_ANSWERS_SQL),
    (qa.answered_questions, qa.ANSWERED_QUESTIONS_SQL), (qa.unanswered_questions, qa.UNANSWERED_QUESTIONS_SQL),
    (qa.orphan_answers, qa.ORPHAN_ANSWERS_SQL),
    (qa.questions_left_answers, qa.QUESTIONS_WITH_ANSWER_STATS_SQL),
    (qa.answers_right_questions, qa.ANSWERS_WITH_QUESTION_SQL), (qa.tag_counts, qa.TAG_COUNTS_SQL),
    (qa.accepted_answer_check, qa.ACCEPTED_ANSWER_CHECK_SQL),
    (qa.score_stats_by_tag, qa.SCORE_STATS_BY_TAG_SQL),
    (qa.tag_mean_answer_score, qa.TAG_MEAN_ANSWER_SCORE_SQL),
    (qa.answer_score_moments, qa.ANSWER_SCORE_MOMENTS_SQL), (qa.score_sum, qa.ANSWER_SCORE_SUM_SQL),
    (qa.score_max, qa.ANSWER_SCORE_MAX_SQL), (qa.score_sum_count, qa.ANSWER_SCORE_SUM_COUNT_SQL),
    (qa.top_answers, qa.TOP_ANSWERS_SQL), (qa.question_vectors, qa.QUESTION_VECTORS_SQL),
    (qa.questions_per_language, qa.QUESTIONS_PER_LANGUAGE_SQL),
    (qa.nearest_centroid, qa.NEAREST_SEED_SQL), (qa.kmeans_step, qa.KMEANS_STEP_SQL),
    (qa.kmeans_fit, qa.KMEANS_FIT_SQL), (qa.kmeans_trace, qa.KMEANS_TRACE_SQL),
    (qa.centroid_distance_matrix, qa.CENTROID_DISTANCES_SQL),
    (qa.cluster_questions, qa.CLUSTER_REPORT_SQL),
    (qa.cluster_report_compat, qa.CLUSTER_REPORT_AS_CODED_SQL),
    (qa.sample_seeds_stratified, qa.STRATIFIED_SEEDS_SQL),
    (qa.sample_seeds_uniform, qa.UNIFORM_SEEDS_SQL),
    (words.tokenize_lines, words.BOOK_TOKENS_SQL), (words.word_count, words.BOOK_WORD_COUNT_SQL),
    (words.top_words, words.BOOK_TOP_WORDS_SQL), (words.grep_lines, words.GREP_JAVA_SQL),
    (words.key_lines_by_first_word, words.FIRST_WORD_SQL),
    (words.distinct_lines, words.DISTINCT_BOOK_LINES_SQL),
    (words.shared_vocabulary, words.SHARED_VOCABULARY_SQL),
    (words.book_only_tokens, words.BOOK_ONLY_TOKENS_SQL), (words.union_text_lines, words.UNION_TEXT_SQL),
    (words.gzip_text_roundtrip, words.BOOK_LINES_SQL),
    (words.word_counts_sequence_file, words.BOOK_WORD_COUNT_SQL),
    (words.word_counts_hadoop_format, words.BOOK_WORD_COUNT_SQL),
    (languages.ingest_articles, languages.INGEST_ARTICLES_SQL),
    (languages.rank_languages, languages.RANK_LANGUAGES_SQL),
    (languages.filter_mentions, languages.MENTIONS_JAVA_SQL),
    (languages.term_article_pairs, languages.LANGUAGE_ARTICLE_PAIRS_SQL),
    (languages.rank_languages_from_index, languages.RANK_MENTIONED_LANGUAGES_SQL),
    (languages.rank_languages_fused, languages.RANK_MENTIONED_LANGUAGES_SQL),
    (languages.language_cooccurrence, languages.LANGUAGE_COOCCURRENCE_SQL),
    (languages.language_occurrences, languages.SCALA_OCCURRENCES_SQL),
    (languages.article_keywords, languages.ARTICLE_KEYWORDS_SQL),
    (languages.search_articles, languages.SEARCH_ARTICLES_SQL), (words.book_phrases, words.BOOK_PHRASES_SQL),
    (qa.kmeans_fit_uniform, qa.KMEANS_FIT_UNIFORM_SQL), (time_use.time_use_gender_gap, time_use.TIME_USE_GENDER_GAP_SQL),
    (messages.user_return_curve, messages.USER_RETURN_CURVE_SQL),
    (time_use.classify_activity_columns, time_use.ACTIVITY_FAMILIES_SQL),
    (time_use.time_use_summary, time_use.TIME_USE_SUMMARY_SQL),
    (time_use.time_use_report, time_use.TIME_USE_REPORT_SQL),
    (time_use.time_use_report_sql, time_use.TIME_USE_REPORT_SQL),
    (time_use.catalog_time_use_table, time_use.TIME_USE_REPORT_SQL),
    (time_use.time_use_grouped_typed_compat, time_use.TIME_USE_WHOLE_HOURS_SQL),
    (time_use.time_use_grouped_compat, time_use.TIME_USE_BY_VALUES_SQL),
    (time_use.activity_minutes_long, time_use.ACTIVITY_MINUTES_LONG_SQL),
    (time_use.recode_survey_missing, time_use.RECODE_MISSING_SQL),
    (messages.ingest_tweets, messages.MESSAGES_SQL),
    (messages.messages_json_roundtrip, messages.MESSAGES_SQL),
    (messages.language_mentions_stream, messages.LANGUAGE_MENTIONS_SQL),
    (messages.tweet_word_count, messages.MESSAGE_WORD_COUNT_SQL),
    (storage.postings_csv_roundtrip, TYPED_POSTINGS_SQL),
    (storage.postings_hash_layout, TYPED_POSTINGS_SQL),
    (storage.postings_range_layout, TYPED_POSTINGS_SQL),
    (storage.join_bucketed_questions_answers, qa.QUESTION_ANSWER_PAIRS_SQL),
    (qa.group_postings, qa.GROUPED_POSTINGS_SQL),
    (languages.language_index, languages.LANGUAGE_INDEX_SQL),
    (messages.names_by_location, messages.NAMES_BY_LOCATION_SQL),
    (words.split_lines_by_pattern, words.WHITESPACE_SPLIT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, tables, job, sql):
    path, con = tables
    compare(job(spark, path), con, sql)
