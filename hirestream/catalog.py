"""Registry of queries by name. Each query takes a SparkSession and a data folder, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirestream.jobs.backfill import (
    backfill_application_topic,
    backfill_metric_topics,
    republish_missing_candidates,
)
from hirestream.jobs.deletes import (
    cascade_delete_candidates,
    delete_positions_set_null,
    erase_candidates_from_topics,
    metrics_after_deletes,
)
from hirestream.jobs.end_to_end import profiles_to_dashboard, serve_new_installation
from hirestream.jobs.export import export_table_snapshot, positions_as_json
from hirestream.jobs.ingest import ingest_profiles, profile_intake_by_day
from hirestream.jobs.restore import restore_tables_from_topics
from hirestream.jobs.setup import create_tables_and_default_positions
from hirestream.jobs.submit import assign_serial_ids, submit_application_requests
from hirestream.jobs.upsert import upsert_candidates
from hirestream.metrics.changelog import (
    daily_metric_snapshots,
    metric_increments,
    running_position_changelog,
)
from hirestream.metrics.daily import incremental_daily_metrics
from hirestream.metrics.dashboard import (
    current_position_table,
    dashboard_refresh,
    experience_shares,
    overview_totals,
    score_histogram,
)
from hirestream.metrics.definitions import application_metrics
from hirestream.metrics.refreshes import (
    dashboard_sessions,
    dashboard_staleness,
    refresh_deltas,
)
from hirestream.models.acceptance import predict_acceptance
from hirestream.models.recommendations import recommend_positions
from hirestream.models.scores import fit_score_rule, predict_scores
from hirestream.models.segments import applicant_segments
from hirestream.quality.audit import audit_stored_constraints
from hirestream.quality.constraints import (
    column_completeness,
    length_violations,
    orphan_requests,
    primary_key_violations,
    replay_candidate_inserts,
    unique_email_violations,
)
from hirestream.quality.identity import candidate_identity_clusters
from hirestream.quality.messages import (
    decode_application_events,
    late_event_report,
    payload_schema_drift,
    quarantine_application_events,
    topic_offset_ranges,
)
from hirestream.quality.reconciliation import (
    reconcile_published_metrics,
    reconcile_table_and_topic,
    stale_event_attributes,
    unprocessed_candidates,
)
from hirestream.quality.scores import age_bonus_impact, audit_scores
from hirestream.reports.applications import (
    repeat_applications,
    score_standing,
    star_applications,
)
from hirestream.reports.candidates import (
    candidate_application_summary,
    candidate_version_history,
    registration_cohorts,
)
from hirestream.reports.decisions import decision_funnel, selection_rates
from hirestream.reports.estimates import (
    approx_distinct_applicants,
    approx_frequent_values,
    approx_wait_quantiles,
)
from hirestream.reports.positions import (
    applicant_demographics,
    daily_position_trend,
    position_overlap,
    position_score_experience_cube,
    position_scorecard,
)
from hirestream.reports.shortlists import stable_shortlists, top_applicants_per_position
from hirestream.sources.profiles import flatten_profiles, rejected_profiles
from hirestream.streaming.applications import stream_candidates_to_applications
from hirestream.streaming.archive import stream_archive_events
from hirestream.streaming.bursts import stream_application_bursts
from hirestream.streaming.deduplicated import (
    stream_country_metrics,
    stream_replay_safe_metrics,
)
from hirestream.streaming.latency import stream_application_latency
from hirestream.streaming.leaderboard import stream_position_leaderboard
from hirestream.streaming.metrics import (
    stream_all_metrics_with_restart,
    stream_experience_ranges,
    stream_position_metrics,
    stream_score_ranges,
)
from hirestream.streaming.replicas import (
    stream_candidate_upsert,
    stream_current_metrics_upsert,
)
from hirestream.streaming.windows import (
    stream_closed_minute_counts,
    stream_hourly_position_metrics,
)

Query = Callable[[SparkSession, str], DataFrame]

_ALL: tuple[Query, ...] = (
    flatten_profiles,
    rejected_profiles,
    backfill_application_topic,
    backfill_metric_topics,
    republish_missing_candidates,
    cascade_delete_candidates,
    delete_positions_set_null,
    erase_candidates_from_topics,
    metrics_after_deletes,
    profiles_to_dashboard,
    serve_new_installation,
    restore_tables_from_topics,
    export_table_snapshot,
    positions_as_json,
    ingest_profiles,
    profile_intake_by_day,
    create_tables_and_default_positions,
    submit_application_requests,
    assign_serial_ids,
    upsert_candidates,
    stream_candidates_to_applications,
    stream_archive_events,
    stream_application_bursts,
    stream_replay_safe_metrics,
    stream_country_metrics,
    stream_application_latency,
    stream_position_leaderboard,
    stream_position_metrics,
    stream_score_ranges,
    stream_experience_ranges,
    stream_all_metrics_with_restart,
    stream_candidate_upsert,
    stream_current_metrics_upsert,
    stream_hourly_position_metrics,
    stream_closed_minute_counts,
    metric_increments,
    daily_metric_snapshots,
    running_position_changelog,
    incremental_daily_metrics,
    overview_totals,
    current_position_table,
    score_histogram,
    experience_shares,
    dashboard_refresh,
    application_metrics,
    refresh_deltas,
    dashboard_staleness,
    dashboard_sessions,
    primary_key_violations,
    unique_email_violations,
    length_violations,
    orphan_requests,
    replay_candidate_inserts,
    column_completeness,
    audit_stored_constraints,
    candidate_identity_clusters,
    decode_application_events,
    quarantine_application_events,
    payload_schema_drift,
    topic_offset_ranges,
    late_event_report,
    reconcile_table_and_topic,
    unprocessed_candidates,
    stale_event_attributes,
    reconcile_published_metrics,
    audit_scores,
    age_bonus_impact,
    star_applications,
    repeat_applications,
    score_standing,
    candidate_application_summary,
    registration_cohorts,
    candidate_version_history,
    approx_distinct_applicants,
    approx_wait_quantiles,
    approx_frequent_values,
    position_scorecard,
    position_score_experience_cube,
    applicant_demographics,
    daily_position_trend,
    position_overlap,
    top_applicants_per_position,
    decision_funnel,
    selection_rates,
    stable_shortlists,
    predict_acceptance,
    recommend_positions,
    fit_score_rule,
    predict_scores,
    applicant_segments,
)

QUERIES = {query.__name__: query for query in _ALL}
