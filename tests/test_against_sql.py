"""Each job against an independent DuckDB statement of its result, on the test tables."""

from __future__ import annotations

import pytest

from rescon.plans import extract, models, narrow, raw, scoring
from rescon.sources import header
from tests.conftest import assert_same_rows, assert_same_schema, tables

CASES = [
    ("header_attributes", raw.header_attributes, header.HEADER_ATTRIBUTES_SQL),
    ("header_check", raw.header_check, header.HEADER_CHECK_SQL),
    ("latest_file_delivery", raw.latest_file_delivery, raw.LATEST_FILE_DELIVERY_SQL),
    ("line_width_profile", raw.line_width_profile, raw.LINE_WIDTH_PROFILE_SQL),
    ("quarantine_pair_lines", raw.quarantine_pair_lines, raw.QUARANTINE_PAIR_LINES_SQL),
    ("file_audit", raw.file_audit, raw.FILE_AUDIT_SQL),
    ("feature_null_counts", raw.feature_null_counts, raw.FEATURE_NULL_COUNTS_SQL),
    ("select_features", raw.select_features, raw.SELECT_FEATURES_SQL),
    ("latest_pairs", raw.latest_pairs, raw.LATEST_PAIRS_SQL),
    ("chain_class_balance", raw.chain_class_balance, raw.CHAIN_CLASS_BALANCE_SQL),
    ("chain_split", raw.chain_split, raw.CHAIN_SPLIT_SQL),
    ("pair_label_conflicts", raw.pair_label_conflicts, raw.PAIR_LABEL_CONFLICTS_SQL),
    ("pair_class_drift", raw.pair_class_drift, raw.PAIR_CLASS_DRIFT_SQL),
    ("column_type_audit", raw.column_type_audit, raw.COLUMN_TYPE_AUDIT_SQL),
    ("feature_drift", raw.feature_drift, raw.FEATURE_DRIFT_SQL),
    ("feature_relevance", raw.feature_relevance, raw.FEATURE_RELEVANCE_SQL),
    ("extract_features", extract.extract_features, raw.EXTRACT_FEATURES_SQL),
    ("scan_narrow_lines", narrow.scan_narrow_lines, narrow.SCAN_NARROW_LINES_SQL),
    ("write_narrow_csv", narrow.write_narrow_csv, narrow.WRITE_NARROW_CSV_SQL),
    ("quarantine_narrow_lines", narrow.quarantine_narrow_lines, narrow.QUARANTINE_NARROW_LINES_SQL),
    ("filter_class", narrow.filter_class, narrow.FILTER_CLASS_SQL),
    ("class_counts", narrow.class_counts, narrow.CLASS_COUNTS_SQL),
    ("minority_size", narrow.minority_size, narrow.MINORITY_SIZE_SQL),
    ("limit_per_class", narrow.limit_per_class, narrow.LIMIT_PER_CLASS_SQL),
    ("union_classes", narrow.union_classes, narrow.UNION_CLASSES_SQL),
    ("undersample", narrow.undersample, narrow.UNDERSAMPLE_SQL),
    ("undersample_approx", narrow.undersample_approx, narrow.UNDERSAMPLE_APPROX_SQL),
    ("train_test_split", narrow.train_test_split, narrow.TRAIN_TEST_SPLIT_SQL),
    ("split_counts", narrow.split_counts, narrow.SPLIT_COUNTS_SQL),
    ("category_class_crosstab", narrow.category_class_crosstab, narrow.CATEGORY_CLASS_CROSSTAB_SQL),
    ("string_index_fit", narrow.string_index_fit, narrow.STRING_INDEX_FIT_SQL),
    ("string_index_apply", narrow.string_index_apply, narrow.STRING_INDEX_APPLY_SQL),
    ("replace_category_index", narrow.replace_category_index, narrow.REPLACE_CATEGORY_INDEX_SQL),
    ("preview_rows", narrow.preview_rows, narrow.PREVIEW_ROWS_SQL),
    ("assemble_features", narrow.assemble_features, narrow.ASSEMBLE_FEATURES_SQL),
    ("labelled_points", narrow.labelled_points, narrow.LABELLED_POINTS_SQL),
    ("minmax_scale_fit", narrow.minmax_scale_fit, narrow.MINMAX_SCALE_FIT_SQL),
    ("minmax_scale_apply", narrow.minmax_scale_apply, narrow.MINMAX_SCALE_APPLY_SQL),
    ("naive_bayes_fit", narrow.naive_bayes_fit, narrow.NAIVE_BAYES_FIT_SQL),
    ("standin_scores", scoring.standin_scores, scoring.STANDIN_SCORES_SQL),
    ("prediction_pairs", scoring.prediction_pairs, scoring.PREDICTION_PAIRS_SQL),
    ("confusion_matrix", scoring.confusion_matrix, scoring.CONFUSION_MATRIX_SQL),
    ("accuracy", scoring.accuracy, scoring.ACCURACY_SQL),
    ("f1_score", scoring.f1_score, scoring.F1_SCORE_SQL),
    ("recall_score", scoring.recall_score, scoring.RECALL_SCORE_SQL),
    ("auc_roc", scoring.auc_roc, scoring.AUC_ROC_SQL),
    ("metrics_summary", scoring.metrics_summary, scoring.METRICS_SUMMARY_SQL),
    ("score_linear_model", scoring.score_linear_model, scoring.SCORE_LINEAR_MODEL_SQL),
    ("grid_points", models.grid_points, models.GRID_POINTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql):
    folder = tables(scale)
    df = job(spark, folder)
    assert_same_schema(df, sql, folder)
    assert_same_rows(df, sql, folder)
