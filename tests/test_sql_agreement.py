"""Each job agrees with an independently written SQL statement over the same tables."""

import os

import pytest

from bookguard.plans import (
    cases,
    cases_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    history,
    history_sql,
    labelled,
    labelled_sql,
    quarantine,
    rebuild,
    site_text,
)
from bookguard.streaming import jobs as streaming
from helpers import assert_same_rows

PAIRS = [
    (cases.confirmed_cases_job, cases_sql.CONFIRMED_CASES_SQL),
    (cases.cases_in_log_or_ledger_job, cases_sql.CASES_IN_LOG_OR_LEDGER_SQL),
    (cases.unmatched_case_reconciliation_job, cases_sql.UNMATCHED_CASE_RECONCILIATION_SQL),
    (labelled.labelled_bookings_job, labelled_sql.LABELLED_BOOKINGS_SQL),
    (labelled.eligible_bookings_job, labelled_sql.ELIGIBLE_BOOKINGS_SQL),
    (labelled.booking_fraud_flag_job, labelled_sql.BOOKING_FRAUD_FLAG_SQL),
    (labelled.creation_user_first_seen_job, labelled_sql.CREATION_USER_FIRST_SEEN_SQL),
    (labelled.failed_logins_job, labelled_sql.FAILED_LOGINS_SQL),
    (labelled.login_active_day_index_job, labelled_sql.LOGIN_ACTIVE_DAY_INDEX_SQL),
    (labelled.booking_client_id_job, labelled_sql.BOOKING_CLIENT_ID_SQL),
    (labelled.bookings_in_window_job, labelled_sql.BOOKINGS_IN_WINDOW_SQL),
    (labelled.distinct_booking_payments_job, labelled_sql.DISTINCT_BOOKING_PAYMENTS_SQL),
    (labelled.booking_payment_enrich_job, labelled_sql.BOOKING_PAYMENT_ENRICH_SQL),
    (labelled.first_booking_per_ref_job, labelled_sql.FIRST_BOOKING_PER_REF_SQL),
    (labelled.population_funnel_job, labelled_sql.POPULATION_FUNNEL_SQL),
    (labelled.canonical_client_key_job, labelled_sql.CANONICAL_CLIENT_KEY_SQL),
    (features.booking_features_job, features_sql.BOOKING_FEATURES_SQL),
    (features.encoded_features_job, features_sql.ENCODED_FEATURES_SQL),
    (features.prior_booking_counts_job, features_sql.PRIOR_BOOKING_COUNTS_SQL),
    (features.whitelist_filter_job, features_sql.WHITELIST_FILTER_SQL),
    (features.whitelist_impact_job, features_sql.WHITELIST_IMPACT_SQL),
    (features.average_daily_rate_job, features_sql.AVERAGE_DAILY_RATE_SQL),
    (features.price_deviation_job, features_sql.PRICE_DEVIATION_SQL),
    (features.seasonal_baseline_match_job, features_sql.SEASONAL_BASELINE_MATCH_SQL),
    (features.ledger_key_match_job, features_sql.LEDGER_KEY_MATCH_SQL),
    (features.agency_flag_job, features_sql.AGENCY_FLAG_SQL),
    (features.check_rate_flag_job, features_sql.CHECK_RATE_FLAG_SQL),
    (features.destination_flag_job, features_sql.DESTINATION_FLAG_SQL),
    (features.fraud_rate_by_destination_country_job, features_sql.FRAUD_RATE_BY_DESTINATION_COUNTRY_SQL),
    (features.fraud_rate_by_agency_prefix_job, features_sql.FRAUD_RATE_BY_AGENCY_PREFIX_SQL),
    (features.payment_type_domain_job, features_sql.PAYMENT_TYPE_DOMAIN_SQL),
    (features.class_summary_job, features_sql.CLASS_SUMMARY_SQL),
    (features.label_encoded_features_job, features_sql.LABEL_ENCODED_FEATURES_SQL),
    (evaluation.threshold_predictions_job, evaluation_sql.THRESHOLD_PREDICTIONS_SQL),
    (evaluation.classification_report_job, evaluation_sql.CLASSIFICATION_REPORT_SQL),
    (evaluation.pr_curve_job, evaluation_sql.PR_CURVE_SQL),
    (evaluation.threshold_candidates_job, evaluation_sql.THRESHOLD_CANDIDATES_SQL),
    (evaluation.roc_auc_job, evaluation_sql.ROC_AUC_SQL),
    (evaluation.agreement_metrics_job, evaluation_sql.AGREEMENT_METRICS_SQL),
    (evaluation.threshold_sweep_job, evaluation_sql.THRESHOLD_SWEEP_SQL),
    (rebuild.relabel_late_cases_job, labelled_sql.RELABEL_LATE_CASES_SQL),
    (streaming.stream_first_booking_job, labelled_sql.STREAM_FIRST_BOOKING_SQL),
    (streaming.stream_failed_logins_24h_job, labelled_sql.STREAM_FAILED_LOGINS_24H_SQL),
    (streaming.stream_labelled_bookings_job, labelled_sql.STREAM_LABELLED_BOOKINGS_SQL),
    (history.failures_before_success_job, history_sql.FAILURES_BEFORE_SUCCESS_SQL),
    (history.fraud_history_job, history_sql.FRAUD_HISTORY_SQL),
    (quarantine.quarantine_sources_job, history_sql.QUARANTINE_SQL),
    (features.extended_booking_features_job, features_sql.EXTENDED_BOOKING_FEATURES_SQL),
    (features.feature_drift_job, features_sql.FEATURE_DRIFT_SQL),
    (cases.label_maturity_job, cases_sql.LABEL_MATURITY_SQL),
    (site_text.boilerplate_lines_job, site_text.BOILERPLATE_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, data_dir, job, sql):
    source = os.path.join(data_dir, "sf0.001")
    assert_same_rows(job(spark, source), sql, source)


ODD = [
    (labelled.labelled_bookings_job, labelled_sql.LABELLED_BOOKINGS_SQL),
    (features.booking_features_job, features_sql.BOOKING_FEATURES_SQL),
    (labelled.population_funnel_job, labelled_sql.POPULATION_FUNNEL_SQL),
    (features.average_daily_rate_job, features_sql.AVERAGE_DAILY_RATE_SQL),
    (history.failures_before_success_job, history_sql.FAILURES_BEFORE_SUCCESS_SQL),
    (history.fraud_history_job, history_sql.FRAUD_HISTORY_SQL),
    (quarantine.quarantine_sources_job, history_sql.QUARANTINE_SQL),
    (features.extended_booking_features_job, features_sql.EXTENDED_BOOKING_FEATURES_SQL),
    (features.feature_drift_job, features_sql.FEATURE_DRIFT_SQL),
    (cases.label_maturity_job, cases_sql.LABEL_MATURITY_SQL),
    (site_text.boilerplate_lines_job, site_text.BOILERPLATE_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", ODD, ids=[j.__name__ for j, _ in ODD])
def test_job_matches_sql_on_dirty_rows(spark, data_dir, job, sql):
    source = os.path.join(data_dir, "odd")
    if not os.path.isdir(source):
        pytest.skip("no dirty sample")
    assert_same_rows(job(spark, source), sql, source)
