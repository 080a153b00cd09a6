"""Each job against the result SQL that states its result, at two scales."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from vintner.plans import layers as L
from vintner.plans import member as MB
from vintner.plans import modeling as M
from vintner.plans import registry as R
from vintner.plans import scoring as SC
from vintner.plans import storage as ST

CASES = {
    "read_raw_lab_file": (L.read_raw_lab_file, L.RAW_RECORDS_SQL),
    "add_total_acidity": (L.add_total_acidity, L.RAW_WITH_TOTAL_ACIDITY_SQL),
    "normalize_column_names": (L.normalize_column_names, L.RAW_RECORDS_SQL),
    "ingest_bronze": (L.ingest_bronze, L.RAW_WITH_TOTAL_ACIDITY_SQL),
    "latest_sample_records": (L.latest_sample_records, L.LATEST_SAMPLE_RECORDS_SQL),
    "clean_silver_samples": (L.clean_silver_samples, L.SILVER_SQL),
    "quarantine_rejected_samples": (L.quarantine_rejected_samples, L.QUARANTINE_SQL),
    "quarantine_summary": (L.quarantine_summary, L.QUARANTINE_SUMMARY_SQL),
    "build_gold_features": (L.build_gold_features, L.GOLD_SQL),
    "build_training_layers": (L.build_training_layers, L.GOLD_SQL),
    "build_layers_with_own_steps": (L.build_layers_with_own_steps, L.OWN_STEPS_GOLD_SQL),
    "build_scoring_layers": (L.build_scoring_layers, L.SCORING_GOLD_SQL),
    "save_table_overwrite": (ST.save_table_overwrite, ST.HOLDOUT_ROWS_SQL),
    "take_sample": (SC.take_sample, SC.FIRST_HOLDOUT_ROWS_SQL),
    "stamp_model_version": (SC.stamp_model_version, SC.STAMPED_INCOMING_SQL),
    "predict_linear": (SC.predict_linear, SC.PREDICT_LINEAR_SQL),
    "batch_score": (SC.batch_score, SC.BATCH_SCORES_SQL),
    "score_all_incoming": (SC.score_all_incoming, SC.SCORED_INCOMING_SQL),
    "score_new_drop": (SC.score_new_drop, SC.SCORED_DROP_SQL),
    "train_test_split": (M.train_test_split, M.HASH_SPLIT_SQL),
    "train_test_split_exact": (M.train_test_split_exact, M.EXACT_SPLIT_SQL),
    "select_features_label": (M.select_features_label, M.FEATURES_LABEL_SQL),
    "best_run": (R.best_run, R.BEST_RUNS_SQL),
    "experiment_leaderboard": (R.experiment_leaderboard, R.LEADERBOARD_SQL),
    "experiment_run_history": (R.experiment_run_history, R.RUN_HISTORY_SQL),
    "run_metrics_long": (R.run_metrics_long, R.RUN_ENTRIES_SQL),
    "version_lineage": (R.version_lineage, R.VERSION_LINEAGE_SQL),
    "resolve_model_version": (R.resolve_model_version, R.RESOLVED_VERSIONS_SQL),
    "assign_versions": (R.assign_versions, R.NEW_VERSIONS_SQL),
    "register_best_model": (R.register_best_model, R.REGISTERED_BEST_SQL),
    "merge_tags": (R.merge_tags, R.MERGED_TAGS_SQL),
    "audit_all_models": (R.audit_all_models, R.AUDIT_ALL_SQL),
    "audit_tags": (lambda s, d: R.audit_tags(s, d, fail_on_reject=False), R.AUDIT_ONE_SQL),
    "stage_compliant_versions": (R.stage_compliant_versions, R.STAGED_VERSIONS_SQL),
    "promote_staging": (R.promote_staging, R.PROMOTED_VERSIONS_SQL),
    "promotion_decision": (R.promotion_decision, R.DECISIONS_SQL),
    "select_id_target_features": (MB.select_id_target_features, MB.ID_TARGET_FEATURES_SQL),
    "category_vocabulary": (MB.category_vocabulary, MB.VOCABULARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, tiny, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tiny), tiny, sql)


@pytest.mark.parametrize(
    "name",
    [
        "clean_silver_samples",
        "quarantine_rejected_samples",
        "quarantine_summary",
        "score_all_incoming",
        "merge_tags",
        "audit_all_models",
    ],
)
def test_matches_result_sql_at_larger_scale(spark, small, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small), small, sql)


def test_partitioned_save_matches_input(spark, tiny):
    assert_same_rows(ST.save_table_partitioned(spark, tiny), tiny, ST.INCOMING_ROWS_SQL, ordered_columns=False)


@pytest.mark.parametrize("metric", ["rmse", "mae", "r2"])
def test_holdout_metrics_match_result_sql(spark, small, metric):
    job = {"rmse": M.metric_rmse, "mae": M.metric_mae, "r2": M.metric_r2}[metric]
    sql = f"SELECT run_id, colour, n, {metric} FROM ({M.HOLDOUT_METRICS_SQL})"
    assert_same_rows(job(spark, small), small, sql, digits=6)


def test_evaluate_run_matches_result_sql(spark, small):
    assert_same_rows(M.evaluate_run(spark, small), small, M.HOLDOUT_METRICS_SQL, digits=6)


@pytest.mark.parametrize(
    "name",
    [
        "latest_sample_records",
        "clean_silver_samples",
        "quarantine_rejected_samples",
        "quarantine_summary",
        "build_scoring_layers",
        "train_test_split_exact",
        "resolve_model_version",
        "merge_tags",
        "audit_all_models",
        "version_lineage",
        "experiment_leaderboard",
        "experiment_run_history",
        "score_all_incoming",
    ],
)
def test_matches_result_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), odd, sql)


@pytest.mark.parametrize("folder", ["tiny", "small", "odd"])
def test_comparison_matches_result_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(R.compare_models(spark, tables), tables, R.COMPARISON_SQL, digits=6)
