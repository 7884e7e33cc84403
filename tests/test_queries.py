"""Compare each deterministic query with its reference SQL, on the sample tables and on small adversarial tables."""

import re

import pytest

from shiftledger.queries import (
    audits,
    audits_sql,
    jobs,
    jobs_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    workforce,
    workforce_sql,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    plans_that_write,
    run_duckdb_sql,
)

REFERENCE_SQL = {
    jobs.sync_device_logs: jobs_sql.LOG_AFTER_POLL,
    jobs.upsert_punch_log: jobs_sql.LOG_AFTER_RESYNC,
    jobs.terminal_to_hr: jobs_sql.CATCH_UP_EXPORTS,
    jobs.publish_sales_yesterday: jobs_sql.MORNING_SALES_PUNCHES,
    jobs.field_sales_to_punches: jobs_sql.FIELD_SALES_PUNCHES,
    jobs.publish_crm_previous_day: jobs_sql.MORNING_CRM_PUNCHES,
    jobs.run_daily_cycle: jobs_sql.DAILY_CYCLE_EXPORTS,
    jobs.local_to_utc: jobs_sql.UTC_LOG,
    jobs.export_to_hr: jobs_sql.EXPORTED_ROWS,
    jobs.retract_hr_punches: jobs_sql.HR_CORRECTIONS,
    jobs.deliver_punch_log: jobs_sql.DELIVERED_PUNCHES,
    jobs.deliver_activities_utc: jobs_sql.DELIVERED_ACTIVITIES,
    jobs.refresh_roster: jobs_sql.REFRESHED_ROSTER,
    jobs.ingest_timelines: jobs_sql.INGESTED_ACTIVITIES,
    jobs.publish_sales_today: jobs_sql.EVENING_SALES_DAYS,
    jobs.publish_crm_current_day: jobs_sql.EVENING_CRM_DAYS,
    jobs.merge_late_sales_days: jobs_sql.MERGED_FIELD_DAYS,
    jobs.compact_tasks: jobs_sql.COMPACTED_TASKS,
    jobs.quarantine_timelines: jobs_sql.REJECTED_TIMELINES,
    jobs.roster_history: jobs_sql.ROSTER_PERIODS,
    jobs.quarantine_crm_rows: jobs_sql.REJECTED_CRM_RECORDS,
    jobs.backfill_crm_days: jobs_sql.CRM_DAY_HISTORY,
    jobs.repair_crm_shift: jobs_sql.CRM_REPAIRS,
    jobs.punch_fan_in: jobs_sql.PUNCH_HISTORY,
    audits.table_freshness: audits_sql.TABLE_FRESHNESS,
    audits.table_integrity: audits_sql.TABLE_INTEGRITY,
    audits.month_high_water_mark: audits_sql.HIGH_WATER_MARKS,
    audits.keyset_page: audits_sql.NEXT_PAGE,
    audits.reconcile_punch_log: audits_sql.LOG_DISCREPANCIES,
    audits.replication_gap_ranges: audits_sql.GAP_RANGES,
    audits.duplicate_punches: audits_sql.DUPLICATE_PUNCHES,
    audits.reconcile_hr_outbox: audits_sql.OUTBOX_DISCREPANCIES,
    audits.delivery_funnel: audits_sql.DELIVERY_FUNNEL,
    audits.export_latency: audits_sql.EXPORT_LATENCIES,
    audits.outbox_unread_backlog: audits_sql.UNREAD_BACKLOG,
    audits.truncated_id_collisions: audits_sql.ID_COLLISIONS,
    audits.terminal_upload_health: audits_sql.UPLOAD_HEALTH,
    audits.terminal_clock_repairs: audits_sql.CLOCK_REPAIRS,
    audits.terminal_outages: audits_sql.OUTAGES,
    audits.mapping_conflicts: audits_sql.MAPPING_CONFLICTS,
    audits.unmapped_source_ids: audits_sql.UNMAPPED_LOGINS,
    audits.identity_clusters: audits_sql.IDENTITY_CLUSTERS,
    audits.roster_fetch_audit: audits_sql.FETCH_AUDIT,
    audits.roster_changes: audits_sql.ROSTER_CHANGES,
    audits.activity_while_inactive: audits_sql.INACTIVE_FIELD_DAYS,
    audits.roster_timeline_lookup: audits_sql.TIMELINE_COVERAGE,
    audits.missed_timeline_fetches: audits_sql.MISSED_FETCHES,
    audits.misdirected_timelines: audits_sql.MISDIRECTED_TIMELINES,
    audits.normalize_iso_times: audits_sql.ACTIVITY_TIMES,
    audits.refetch_yield: audits_sql.REFETCH_YIELD,
    audits.activity_revisions: audits_sql.ACTIVITY_REVISIONS,
    audits.withdrawn_activities: audits_sql.WITHDRAWN_ACTIVITIES,
    audits.superseded_sales_punches: audits_sql.SUPERSEDED_PUNCHES,
    audits.crm_run_counts: audits_sql.CRM_PUBLISHING_COUNTS,
    workforce.sales_day_mapped: workforce_sql.MAPPED_FIELD_DAYS,
    workforce.sales_day_unmapped: workforce_sql.UNMAPPED_FIELD_DAYS,
    workforce.daily_first_in_last_out: workforce_sql.FIRST_IN_LAST_OUT,
    workforce.debounce_punches: workforce_sql.DEBOUNCED_PUNCHES,
    workforce.pair_in_out_punches: workforce_sql.PAIRED_PUNCHES,
    workforce.unified_timesheet: workforce_sql.UNIFIED_TIMESHEET,
    workforce.monthly_muster: workforce_sql.MONTHLY_MUSTER,
    workforce.monthly_payroll_hours: workforce_sql.MONTHLY_HOURS,
    workforce.implausible_app_days: workforce_sql.IMPLAUSIBLE_DAYS,
    workforce.absence_streaks: workforce_sql.ABSENCE_STREAKS,
    workforce.late_arrivals: workforce_sql.LATE_ARRIVALS,
    workforce.hourly_occupancy: workforce_sql.HOURLY_OCCUPANCY,
    workforce.buddy_punch_pairs: workforce_sql.BUDDY_PAIRS,
    workforce.weekly_crm_hours: workforce_sql.WEEKLY_HOURS,
    workforce.terminal_punch_during_crm_shift: workforce_sql.TERMINAL_USE_DURING_SHIFTS,
    workforce.field_visit_summary: workforce_sql.VISIT_SUMMARY,
    workforce.field_route_distance: workforce_sql.ROUTE_DISTANCES,
    workforce.visit_areas: workforce_sql.VISIT_AREAS,
    workforce.region_field_coverage: workforce_sql.FIELD_COVERAGE,
    workforce.reporting_chains: workforce_sql.REPORTING_CHAINS,
    workforce.team_activity_rollup: workforce_sql.TEAM_ACTIVITY,
    streams.stream_device_sync: streams_sql.SYNCED_LOG,
    streams.stream_terminal_to_hr: streams_sql.RELAYED_EXPORTS,
    streams.stream_hr_export: streams_sql.FINAL_OUTBOX,
    streams.stream_overdue_exports: streams_sql.OVERDUE_EXPORTS,
    streams.stream_timeline_ingest: streams_sql.ACTIVITY_VERSIONS,
    streams.stream_sales_days: streams_sql.LIVE_SALES_DAYS,
    streams.stream_crm_punches: streams_sql.UNSEEN_CRM_PUNCHES,
    streams.stream_terminal_load: streams_sql.TERMINAL_LOAD,
    streams.stream_work_sessions: streams_sql.WORK_SESSIONS,
    streams.stream_presence_state: streams_sql.PRESENCE_BOARD,
    steps.scan_month_shard: steps_sql.OPEN_SHARD_ROWS,
    steps.project_device_logs: steps_sql.RENAMED_DEVICE_ROWS,
    steps.eligible_punches: steps_sql.ELIGIBLE_PUNCHES,
    steps.truncate_employee_id: steps_sql.HR_IDS,
    steps.ordered_delta: steps_sql.EXPORT_DELTA,
    steps.append_outbox: steps_sql.NEVER_EXPORTED_ROWS,
    steps.parse_roster_json: steps_sql.ROSTER_ENTRIES,
    steps.filter_active_roster: steps_sql.ACTIVE_ENTRIES,
    steps.overwrite_snapshot: steps_sql.RESTAMPED_ROSTER,
    steps.parse_timeline_json: steps_sql.TIMELINE_VALIDATION_RESULTS,
    steps.flatten_timeline: steps_sql.TIMELINE_ACTIVITIES,
    steps.filter_since_day: steps_sql.TASKS_SINCE_YESTERDAY,
    steps.punch_candidates: steps_sql.PUNCH_CANDIDATES,
    steps.map_sales_ids: steps_sql.MAPPED_TASKS,
    steps.unmapped_sales_tasks: steps_sql.UNMAPPED_TASKS,
    steps.order_day_pairs: steps_sql.ORDERED_DAY_PAIRS,
    steps.fill_pair_or_now: steps_sql.PAIRS_FILLED_OR_NOW,
    steps.fill_pair_or_drop: steps_sql.PAIRS_FILLED_OR_DROPPED,
    steps.pair_to_punches: steps_sql.CANDIDATE_SALES_PUNCHES,
    steps.append_with_audit: steps_sql.ALL_SALES_DAYS,
    steps.insert_if_absent: steps_sql.MISSING_SALES_PUNCHES,
    steps.publish_sales_days: steps_sql.WEEK_OF_SALES_DAYS,
    steps.filter_previous_day: steps_sql.YESTERDAYS_RECORDS,
    steps.parse_crm_times: steps_sql.PARSED_CRM_TIMES,
    steps.shift_crm_times: steps_sql.SHIFTED_CRM_TIMES,
    steps.union_mapped_unmapped: steps_sql.COUNTED_RECORDS,
    steps.map_crm_ids: steps_sql.MAPPED_RECORDS,
    steps.unmapped_crm_rows: steps_sql.UNMAPPED_RECORDS,
    steps.distinct_mapping_keys: steps_sql.MAPPING_KEYS,
    steps.publish_crm_days: steps_sql.WEEK_OF_CRM_DAYS,
}
GENERATED_ID_COLUMNS = {
    jobs.sync_device_logs: "log_id",
    jobs.upsert_punch_log: "log_id",
    jobs.terminal_to_hr: "id",
    jobs.publish_sales_yesterday: "device_log_id",
    jobs.field_sales_to_punches: "device_log_id",
    jobs.publish_crm_previous_day: "device_log_id",
    jobs.run_daily_cycle: "id",
    streams.stream_device_sync: "log_id",
    streams.stream_terminal_to_hr: "id",
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


def assert_matches_reference_sql(spark, query, input_dir):
    with plans_that_write() as plans:
        df = query(spark, str(input_dir))
    for plan in [*plans, get_physical_plan(df)]:
        assert not re.search(
            "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
        )
    result = df.toArrow()
    if generated_id_col := GENERATED_ID_COLUMNS.get(query):
        assert len(result[generated_id_col].drop_null().unique()) == result.num_rows
        result = result.drop_columns(generated_id_col)
    assert_same_rows(result, run_duckdb_sql(input_dir, REFERENCE_SQL[query]))
    return result


@parametrize_queries
def test_matches_reference_sql_on_sample_tables(spark, data_dir, query):
    assert assert_matches_reference_sql(spark, query, data_dir / "sf0.01").num_rows > 0


@parametrize_queries
def test_matches_reference_sql_on_adversarial_tables_without_broadcast(
    spark, hostile_tables, without_broadcast, query
):
    assert_matches_reference_sql(spark, query, hostile_tables)


@pytest.mark.parametrize(
    "query, order",
    [
        (steps.ordered_delta, ["log_id"]),
        (steps.order_day_pairs, ["day_start_type", "user_erp_id", "punch_date"]),
    ],
)
def test_ordered_queries_return_sorted_rows(spark, data_dir, query, order):
    sort_keys = [
        [row[name] for name in order]
        for row in query(spark, str(data_dir / "sf0.001")).collect()
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_micro_batch_plans_are_captured(spark, data_dir):
    with plans_that_write() as plans:
        streams.stream_terminal_load(spark, str(data_dir / "sf0.001"))
    assert sum("HashAggregate" in plan for plan in plans) >= 3
