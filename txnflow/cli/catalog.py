"""Registry of the reports and streaming jobs that the CLI runs by name."""

from __future__ import annotations

from txnflow.audits import deliveries, exports, letters, messages, store
from txnflow.fraud import anomalies, classifier, devices, features, monitoring, rules
from txnflow.plans import stages
from txnflow.reports import accounts, estimates, forecast, segments, volumes
from txnflow.streaming import (
    aggregates,
    heavy_hitters,
    lateness,
    matching,
    sessions,
    settlement,
    storage,
)

# Each report takes a SparkSession and the data directory, and returns a DataFrame.
REPORTS = {
    report.__name__: report
    for report in (
        stages.type_export_rows,
        stages.parse_profile_responses,
        stages.export_dates_to_iso,
        stages.enrich_profiles,
        stages.encode_records,
        stages.decode_messages,
        stages.repair_messages,
        stages.build_request_payloads,
        exports.export_column_profile,
        exports.ingest_run_counts,
        exports.reconcile_exports_with_topic,
        messages.required_field_violations,
        messages.message_schema_drift,
        messages.topic_offset_gaps,
        messages.lateness_by_allowance,
        messages.resend_rates_daily,
        deliveries.message_delivery_audit,
        deliveries.delivery_latency_daily,
        deliveries.consumer_lag_daily,
        deliveries.delivery_health_daily,
        deliveries.receiver_outages,
        letters.dead_letter_backlog,
        store.incomplete_records,
        store.transaction_corrections,
        store.account_continuity_breaks,
        volumes.daily_volume_rollup,
        volumes.top_merchants_by_location,
        volumes.customer_group_spending,
        accounts.account_monthly_statements,
        accounts.end_of_day_balances,
        accounts.occupation_history,
        estimates.approx_active_accounts,
        estimates.approx_amount_quantiles,
        estimates.approx_resend_screen,
        segments.account_segments,
        forecast.daily_volume_forecast,
        features.velocity_features,
        features.novelty_features,
        features.merchant_fraud_history,
        rules.amount_outliers,
        rules.rapid_location_changes,
        rules.double_charges,
        rules.shared_ip_logins,
        devices.device_rings,
        devices.hops_to_fraud,
        devices.fraud_risk_spread,
        classifier.fraud_classifier,
        anomalies.anomaly_scores,
        monitoring.rule_precision,
        monitoring.signal_drift,
    )
}

# Each job builder takes `messages` and `folder`; some also take `store` or `reviews`.
STREAM_JOBS = {
    job.__name__.removesuffix("_job"): job
    for job in (
        storage.archive_job,
        storage.upsert_job,
        storage.drop_resends_job,
        aggregates.hourly_totals_job,
        aggregates.velocity_alerts_job,
        aggregates.account_state_job,
        sessions.sessions_job,
        settlement.settlement_job,
        lateness.late_routing_job,
        matching.baseline_alerts_job,
        matching.match_reviews_job,
        heavy_hitters.heavy_hitters_job,
    )
}
