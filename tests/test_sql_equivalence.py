"""Each job against its equivalent SQL, on the sf0.01 tables and the odd ones
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from slant.plans import audit, experiments, features, incoming, ingest, models, splits
from tests.compare import assert_same_rows, duck

CASES = [
    ("dataset_shape", audit.dataset_shape, audit.DATASET_SHAPE_SQL),
    ("null_counts", audit.null_counts, audit.NULL_COUNTS_SQL),
    ("class_distribution", audit.class_distribution, audit.CLASS_DISTRIBUTION_SQL),
    ("blank_text_rows", audit.blank_text_rows, audit.BLANK_TEXT_ROWS_SQL),
    ("combine_text", audit.combine_text, audit.COMBINE_TEXT_SQL),
    ("prepare_article_text", audit.prepare_article_text, audit.PREPARE_ARTICLE_TEXT_SQL),
    ("text_preview", audit.text_preview, audit.TEXT_PREVIEW_SQL),
    ("head_rows", audit.head_rows, audit.HEAD_ROWS_SQL),
    ("ranked_class_distribution", audit.ranked_class_distribution, audit.RANKED_CLASS_DISTRIBUTION_SQL),
    ("publisher_class_distribution", audit.publisher_class_distribution, audit.PUBLISHER_CLASS_DISTRIBUTION_SQL),
    ("audit_raw_articles", audit.audit_raw_articles, audit.AUDIT_RAW_ARTICLES_SQL),
    ("quarantine_invalid_articles", audit.quarantine_invalid_articles, audit.QUARANTINE_INVALID_ARTICLES_SQL),
    ("validate_article_schema", audit.validate_article_schema, audit.VALIDATE_ARTICLE_SCHEMA_SQL),
    ("train_test_split", splits.train_test_split, splits.TRAIN_TEST_SPLIT_SQL),
    ("split_sizes", splits.split_sizes, splits.SPLIT_SIZES_SQL),
    ("split_leakage_check", splits.split_leakage_check, splits.SPLIT_LEAKAGE_CHECK_SQL),
    ("test_distribution", splits.test_distribution, splits.TEST_DISTRIBUTION_SQL),
    ("class_weights", splits.class_weights, splits.CLASS_WEIGHTS_SQL),
    ("attach_class_weights", splits.attach_class_weights, splits.ATTACH_CLASS_WEIGHTS_SQL),
    ("index_labels", splits.index_labels, splits.INDEX_LABELS_SQL),
    ("label_mapping", splits.label_mapping, splits.LABEL_MAPPING_SQL),
    ("tokenize", features.tokenize, features.TOKENIZE_SQL),
    ("remove_stop_words", features.remove_stop_words, features.REMOVE_STOP_WORDS_SQL),
    ("hashing_tf", features.hashing_tf, features.HASHING_TF_SQL),
    ("idf_weights", features.idf_weights, features.IDF_WEIGHTS_SQL),
    ("tfidf_features", features.tfidf_features, features.TFIDF_FEATURES_SQL),
    ("document_frequency_top_terms", features.document_frequency_top_terms, features.DOCUMENT_FREQUENCY_TOP_TERMS_SQL),
    ("hash_collision_report", features.hash_collision_report, features.HASH_COLLISION_REPORT_SQL),
    ("class_top_terms", features.class_top_terms, features.CLASS_TOP_TERMS_SQL),
    ("token_count_profile", features.token_count_profile, features.TOKEN_COUNT_PROFILE_SQL),
    ("naive_bayes_model", models.naive_bayes_model, models.NAIVE_BAYES_MODEL_SQL),
    ("naive_bayes_predictions", models.naive_bayes_predictions, models.NAIVE_BAYES_PREDICTIONS_SQL),
    ("score_unlabelled_rows", models.score_unlabelled_rows, models.SCORE_UNLABELLED_ROWS_SQL),
    ("confusion_counts", models.confusion_counts, models.CONFUSION_COUNTS_SQL),
    ("accuracy", models.accuracy, models.ACCURACY_SQL),
    ("weighted_f1", models.weighted_f1, models.WEIGHTED_F1_SQL),
    ("weighted_precision", models.weighted_precision, models.WEIGHTED_PRECISION_SQL),
    ("weighted_recall", models.weighted_recall, models.WEIGHTED_RECALL_SQL),
    ("per_class_metrics", models.per_class_metrics, models.PER_CLASS_METRICS_SQL),
    ("mistake_distribution", models.mistake_distribution, models.MISTAKE_DISTRIBUTION_SQL),
    ("misclassified_rows", models.misclassified_rows, models.MISCLASSIFIED_ROWS_SQL),
    ("error_analysis_report", models.error_analysis_report, models.ERROR_ANALYSIS_REPORT_SQL),
    ("source_mistake_rates", models.source_mistake_rates, models.SOURCE_MISTAKE_RATES_SQL),
    ("top_confident_mistakes", models.top_confident_mistakes, models.TOP_CONFIDENT_MISTAKES_SQL),
    ("split_ratio_sweep", experiments.split_ratio_sweep, experiments.SPLIT_RATIO_SWEEP_SQL),
    ("csv_ingest_roundtrip", ingest.csv_ingest_roundtrip, ingest.CSV_INGEST_ROUNDTRIP_SQL),
    ("csv_schema_inference", ingest.csv_schema_inference, ingest.CSV_SCHEMA_INFERENCE_SQL),
    ("incoming_known_articles", incoming.incoming_known_articles, incoming.INCOMING_KNOWN_ARTICLES_SQL),
    ("stream_dedup_incoming", incoming.stream_dedup_incoming, incoming.STREAM_DEDUP_INCOMING_SQL),
    ("incoming_arrivals_per_hour", incoming.incoming_arrivals_per_hour, incoming.INCOMING_ARRIVALS_PER_HOUR_SQL),
    ("late_arrival_report", incoming.late_arrival_report, incoming.LATE_ARRIVAL_REPORT_SQL),
    ("stream_score_incoming", incoming.stream_score_incoming, incoming.STREAM_SCORE_INCOMING_SQL),
    ("stream_prediction_share_by_day", incoming.stream_prediction_share_by_day, incoming.STREAM_PREDICTION_SHARE_BY_DAY_SQL),
    ("upsert_scored_articles", incoming.upsert_scored_articles, incoming.UPSERT_SCORED_ARTICLES_SQL),
]

ORDERED = {"head_rows", "csv_schema_inference"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    got = job(spark, data_dir).collect()
    want = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=name in ORDERED)
