"""Each job against a SQL statement of what it returns, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck
from postpulse.plans import archive_jobs as aj
from postpulse.plans import corpus_jobs as cj
from postpulse.plans import event_jobs as ej
from postpulse.plans import line_jobs as lj
from postpulse.plans import model_jobs as mj
from postpulse.plans import score_jobs as sj

CASES = [
    (cj.tokenize_corpus, cj.CORPUS_TOKENS_SQL),
    (cj.strip_mentions_hashtags_corpus, cj.WITHOUT_MENTIONS_HASHTAGS_SQL),
    (cj.mask_urls_corpus, cj.MASKED_URLS_SQL),
    (cj.strip_punctuation_corpus, cj.WITHOUT_PUNCTUATION_SQL),
    (cj.expand_negation_corpus, cj.EXPANDED_NEGATION_SQL),
    (cj.clean_training_corpus, cj.TRAINING_CLEANED_SQL),
    (cj.clean_training_corpus_literal, cj.TRAINING_CLEANED_LITERAL_SQL),
    (cj.remove_stopwords_corpus, cj.CORPUS_TERMS_SQL),
    (cj.word_pairs_corpus, cj.WORD_PAIRS_SQL),
    (cj.filter_min_length_corpus, cj.MIN_LENGTH_ROWS_SQL),
    (cj.project_labeled_corpus, cj.LABELED_PROJECTION_SQL),
    (cj.split_corpus, cj.ID_SPLIT_SQL),
    (cj.corpus_class_balance, cj.CLASS_BALANCE_SQL),
    (cj.read_corpus_lines, cj.CORPUS_LINES_SQL),
    (cj.vocabulary_counts, cj.VOCABULARY_COUNTS_SQL),
    (cj.hashed_term_counts, cj.HASHED_COUNTS_SQL),
    (cj.tf_idf_weights, cj.TF_IDF_WEIGHTS_SQL),
    (mj.naive_bayes_parameters, mj.NB_LOG_PROBABILITIES_SQL),
    (mj.predict_archive, mj.NB_ARCHIVE_SCORES_SQL),
    (mj.persist_and_score, mj.NB_ARCHIVE_SCORES_SQL),
    (mj.event_sentiment, mj.POSITIVE_POSTS_PER_DAY_SQL),
    (mj.nb_unigram_tfidf, mj.UNIGRAM_TFIDF_HOLDOUT_SQL),
    (mj.nb_bigram_tfidf, mj.PAIR_TFIDF_HOLDOUT_SQL),
    (mj.nb_unigram_counts, mj.VOCABULARY_COUNTS_HOLDOUT_SQL),
    (mj.cross_validate, mj.POOLED_FOLD_PREDICTIONS_SQL),
    (mj.weak_label_agreement, mj.WEAK_LABEL_AGREEMENT_SQL),
    (aj.keep_alpha_tokens_archive, aj.ALPHA_TOKENS_SQL),
    (aj.clean_export_archive, aj.EXPORT_CLEANED_SQL),
    (aj.clean_export_archive_literal, aj.EXPORT_CLEANED_LITERAL_SQL),
    (aj.replace_substrings_archive, aj.REWRITTEN_TEXT_SQL),
    (aj.normalize_created_at_archive, aj.MINUTE_STAMPS_SQL),
    (aj.event_time_archive, aj.EVENT_TIMES_SQL),
    (aj.drop_retweets_archive, aj.ORIGINAL_POSTS_SQL),
    (aj.filter_keywords_archive, aj.KEYWORD_MATCHES_SQL),
    (aj.dedupe_archive, aj.FIRST_DELIVERIES_SQL),
    (aj.first_n_archive, aj.NEWEST_POSTS_SQL),
    (aj.search_archive, aj.KEYWORD_SEARCH_SQL),
    (aj.label_by_emoticon_archive, aj.EMOTICON_LABELS_SQL),
    (aj.label_by_lexicon_archive, aj.LEXICON_LABELS_SQL),
    (aj.label_by_substring_archive, aj.SUBSTRING_LABELS_SQL),
    (aj.mention_sentiment, aj.MENTION_SENTIMENT_SQL),
    (aj.weak_label_archive, aj.WEAK_LABELS_SQL),
    (aj.keyword_daily_volume, aj.KEYWORD_DAILY_SQL),
    (aj.lexicon_daily_sentiment, aj.LEXICON_DAILY_SQL),
    (aj.retweet_share_by_day, aj.RETWEET_SHARE_SQL),
    (aj.top_terms_by_day, aj.TOP_DAY_TERMS_SQL),
    (aj.top_hashtags_by_day, aj.TOP_DAY_HASHTAGS_SQL),
    (sj.accuracy_report, sj.CHECKED_ACCURACY_SQL),
    (sj.class_metrics_report, sj.PER_CLASS_METRICS_SQL),
    (sj.daily_sentiment_report, sj.DAILY_POSITIVES_SQL),
    (sj.hourly_sentiment_report, sj.HOURLY_POSITIVES_SQL),
    (sj.sentiment_timeline, sj.TIMELINE_SQL),
    (sj.rank_by_negativity, sj.NEGATIVITY_RANKING_SQL),
    (sj.sentiment_peaks_report, sj.SHARE_PEAKS_SQL),
    (sj.negative_peak_tweets, sj.NEGATIVE_PEAK_POSTS_SQL),
    (sj.volume_sentiment_correlation, sj.VOLUME_SHARE_CORRELATION_SQL),
    (sj.store_predictions, sj.STORED_PREDICTIONS_SQL),
    (sj.load_predictions_arff, sj.ALL_PREDICTIONS_SQL),
    (lj.bad_line_reasons, lj.LINE_REASONS_SQL),
    (lj.bad_line_counts, lj.BAD_LINE_COUNTS_SQL),
    (lj.read_archive_lines, lj.PARSED_POSTS_SQL),
    (lj.first_line_per_file, lj.FIRST_LINES_SQL),
    (lj.clean_archive, lj.CLEANED_RELATION_SQL),
    (lj.export_clean_arff, lj.CLEANED_ARFF_SQL),
    (lj.arff_round_trip, lj.CLEANED_ROWS_SQL),
    (ej.find_event_bursts, ej.EVENT_BURSTS_SQL),
    (ej.measure_retweet_spread, ej.RETWEET_SPREAD_SQL),
    (ej.negativity_cutoffs_report, ej.NEGATIVITY_CUTOFFS_SQL),
    (ej.learn_word_list_files, ej.WORD_LISTS_SQL),
    (ej.remove_deleted_posts, ej.REMAINING_POSTS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, odd, folder_name, job, sql):
    folder = sf001 if folder_name == "sf0.01" else odd
    actual = job(spark, folder)
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(actual.collect(), expected)
