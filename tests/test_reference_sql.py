"""Every report with a closed-form definition equals its DuckDB statement.

Runs at sf0.01 and on the small table copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from tests.compare import duck, rows_of_duck, rows_of_spark, same_bag
from urlsift.plans import bayes, detectors, featurizing, preparation

CASES = {
    "class_counts": (preparation.class_counts, preparation.CLASS_COUNTS_SQL),
    "positive_ratio": (preparation.positive_ratio, preparation.POSITIVE_RATIO_SQL),
    "filter_by_label": (preparation.filter_by_label, preparation.FILTER_BY_LABEL_SQL),
    "sample_negatives": (preparation.sample_negatives, preparation.SAMPLE_NEGATIVES_SQL),
    "union_classes": (preparation.union_classes, preparation.UNION_CLASSES_SQL),
    "rebalance": (preparation.rebalance, preparation.REBALANCE_SQL),
    "rebalance_equal": (preparation.rebalance_equal, preparation.REBALANCE_EQUAL_SQL),
    "train_test_split": (preparation.train_test_split, preparation.TRAIN_TEST_SPLIT_SQL),
    "cv_folds": (preparation.cv_folds, preparation.CV_FOLDS_SQL),
    "row_counts": (preparation.row_counts, preparation.ROW_COUNTS_SQL),
    "labelled_data_profile": (preparation.labelled_data_profile,
                              preparation.LABELLED_DATA_PROFILE_SQL),
    "preview": (preparation.preview, preparation.PREVIEW_SQL),
    "token_class_doc_freq": (preparation.token_class_doc_freq,
                             preparation.TOKEN_CLASS_DOC_FREQ_SQL),
    "vocabulary": (featurizing.vocabulary, featurizing.VOCABULARY_SQL),
    "idf_weights": (featurizing.idf_weights, featurizing.IDF_WEIGHTS_SQL),
    "term_counts": (featurizing.term_counts, featurizing.TERM_COUNTS_SQL),
    "tfidf": (featurizing.tfidf, featurizing.TFIDF_SQL),
    "fit_apply_features": (featurizing.fit_apply_features, featurizing.FIT_APPLY_FEATURES_SQL),
    "features_fit_all": (featurizing.features_fit_all, featurizing.FEATURES_FIT_ALL_SQL),
    "pretokenized_tfidf": (featurizing.pretokenized_tfidf, featurizing.PRETOKENIZED_TFIDF_SQL),
    "nb_fit": (bayes.nb_fit, bayes.NB_FIT_SQL),
    "nb_predict": (bayes.nb_predict, bayes.NB_PREDICT_SQL),
    "nb_top_tokens": (bayes.nb_top_tokens, bayes.NB_TOP_TOKENS_SQL),
    "nb_holdout_report": (bayes.nb_holdout_report, bayes.NB_HOLDOUT_REPORT_SQL),
    "confusion_counts": (bayes.confusion_counts, bayes.CONFUSION_COUNTS_SQL),
    "binary_metrics": (bayes.binary_metrics, bayes.BINARY_METRICS_SQL),
    "confusion_matrix": (bayes.confusion_matrix, bayes.CONFUSION_MATRIX_SQL),
    "auc_score": (bayes.auc_score, bayes.AUC_SCORE_SQL),
    "auc_hard_label": (bayes.auc_hard_label, bayes.AUC_HARD_LABEL_SQL),
    "rmse": (bayes.rmse, bayes.RMSE_SQL),
    "per_class_metrics": (bayes.per_class_metrics, bayes.PER_CLASS_METRICS_SQL),
    "filter_outcome": (bayes.filter_outcome, bayes.FILTER_OUTCOME_SQL),
    "project_predictions": (bayes.project_predictions, bayes.PROJECT_PREDICTIONS_SQL),
    "misclassified_urls": (bayes.misclassified_urls, bayes.MISCLASSIFIED_URLS_SQL),
    "top_confident_benign": (bayes.top_confident_benign, bayes.TOP_CONFIDENT_BENIGN_SQL),
    "top_confident_malicious": (bayes.top_confident_malicious,
                                bayes.TOP_CONFIDENT_MALICIOUS_SQL),
    "detector_confusion_counts": (detectors.detector_confusion_counts,
                                  detectors.DETECTOR_CONFUSION_COUNTS_SQL),
    "detector_binary_metrics": (detectors.detector_binary_metrics,
                                detectors.DETECTOR_BINARY_METRICS_SQL),
    "detector_auc": (detectors.detector_auc, detectors.DETECTOR_AUC_SQL),
    "detector_roc_curve": (detectors.detector_roc_curve, detectors.DETECTOR_ROC_CURVE_SQL),
    "detector_pr_curve": (detectors.detector_pr_curve, detectors.DETECTOR_PR_CURVE_SQL),
    "detector_f1_by_threshold": (detectors.detector_f1_by_threshold,
                                 detectors.DETECTOR_F1_BY_THRESHOLD_SQL),
    "threshold_confusion_table": (detectors.threshold_confusion_table,
                                  detectors.THRESHOLD_CONFUSION_TABLE_SQL),
    "best_f1_threshold": (detectors.best_f1_threshold, detectors.BEST_F1_THRESHOLD_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables = f"{data_root}/{folder}"
    result = job(spark, tables)
    got = rows_of_spark(result)
    want = rows_of_duck(duck(tables), sql, result.columns)
    ok, message = same_bag(got, want)
    assert ok, f"{name} on {folder}: {message}"
