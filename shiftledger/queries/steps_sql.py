"""DuckDB reference SQL for the outputs of individual job steps."""

from shiftledger.queries import sample
from shiftledger.queries.jobs_sql import (
    OUTBOX_COLUMNS,
    build_inserted_punches_sql,
    build_crm_days_sql,
    build_sales_days_sql,
)
from shiftledger.queries.shared_sql import (
    AS_OF,
    CURSOR,
    ENTRIES,
    HAS_VALID_TIMES,
    IN_CANDIDATE,
    IS_ACTIVE,
    IS_ELIGIBLE,
    LANDED_ACTIVITIES,
    OPEN_SHARD,
    OUT_CANDIDATE,
    PARSED_RECORDS,
    RESOLVED_RECORDS,
    SALES_CODES,
    SOURCE_ROWS,
    TIMELINES,
    build_employee_day_pairs_sql,
    build_unpivot_punches_sql,
)

OPEN_SHARD_ROWS = f"SELECT * FROM device_logs WHERE shard_month = {OPEN_SHARD}"
RENAMED_DEVICE_ROWS = f"SELECT * FROM {SOURCE_ROWS}"
ELIGIBLE_PUNCHES = f"SELECT * FROM punch_log WHERE {IS_ELIGIBLE}"
HR_IDS = f"SELECT log_id, user_id, left(user_id, 5) AS empid FROM punch_log WHERE {IS_ELIGIBLE}"
EXPORT_DELTA = f"""
SELECT log_id, user_id, log_date FROM punch_log WHERE {IS_ELIGIBLE} AND log_id > {CURSOR} ORDER BY log_id
"""
NEVER_EXPORTED_ROWS = f"""
SELECT {OUTBOX_COLUMNS} FROM punch_log WHERE {IS_ELIGIBLE} AND log_id > 0 AND log_id NOT IN (SELECT id FROM hr_outbox)
"""

ROSTER_ENTRIES = f"SELECT * FROM {ENTRIES}"
ACTIVE_ENTRIES = f"SELECT * FROM {ENTRIES} WHERE {IS_ACTIVE}"
RESTAMPED_ROSTER = f"SELECT * REPLACE ({AS_OF} AS created_at, {AS_OF} AS updated_at) FROM roster WHERE {IS_ACTIVE}"
TIMELINE_VALIDATION_RESULTS = f"""
SELECT * EXCLUDE (document) REPLACE (CAST(if(reason IS NULL, len(activities), 0) AS INTEGER) AS activities)
FROM {TIMELINES}
"""
TIMELINE_ACTIVITIES = f"SELECT * FROM {LANDED_ACTIVITIES}"

TASKS_SINCE_YESTERDAY = "SELECT * FROM tasks WHERE punch_date >= DATE '2024-03-06'"
PUNCH_CANDIDATES = f"""
SELECT user_erp_id, punch_date, day_start_type, transaction_id, activity_type,
       {IN_CANDIDATE} AS in_candidate, {OUT_CANDIDATE} AS out_candidate
FROM tasks
"""
MAPPED_TASKS = f"SELECT tasks.*, employee_id FROM tasks JOIN {SALES_CODES} ON sales_id = user_erp_id"
UNMAPPED_TASKS = (
    "SELECT * FROM tasks WHERE user_erp_id NOT IN (SELECT sales_id FROM sales_mapping)"
)
ORDERED_DAY_PAIRS = f"SELECT * FROM {build_employee_day_pairs_sql()} ORDER BY day_start_type, user_erp_id, punch_date"
PAIRS_FILLED_OR_NOW = f"""
SELECT * REPLACE (coalesce(p.in_time, p.out_time, {AS_OF}) AS in_time,
                  coalesce(p.out_time, p.in_time, {AS_OF}) AS out_time)
FROM {build_employee_day_pairs_sql()} p
"""
PAIRS_FILLED_OR_DROPPED = f"""
SELECT * REPLACE (coalesce(p.in_time, p.out_time) AS in_time, coalesce(p.out_time, p.in_time) AS out_time)
FROM {build_employee_day_pairs_sql()} p WHERE p.in_time IS NOT NULL OR p.out_time IS NOT NULL
"""
CANDIDATE_SALES_PUNCHES = (
    f"SELECT * FROM {build_unpivot_punches_sql(build_employee_day_pairs_sql())}"
)
ALL_SALES_DAYS = build_sales_days_sql(AS_OF, "true")
MISSING_SALES_PUNCHES = build_inserted_punches_sql(
    build_employee_day_pairs_sql(), "true", AS_OF
)
WEEK_OF_SALES_DAYS = build_sales_days_sql(
    f"TIMESTAMP '{sample.SALES_MORNING_RUN}'", "punch_date >= DATE '2024-02-29'"
)

YESTERDAYS_RECORDS = "SELECT * FROM crm_records WHERE punch_date = DATE '2024-03-13'"
PARSED_CRM_TIMES = f"SELECT * FROM {PARSED_RECORDS}"
SHIFTED_CRM_TIMES = f"""
SELECT eng_id, punch_date, started - INTERVAL 330 MINUTE AS in_time, ended - INTERVAL 330 MINUTE AS out_time
FROM {PARSED_RECORDS} WHERE {HAS_VALID_TIMES}
"""
COUNTED_RECORDS = f"SELECT * EXCLUDE (started, ended) FROM {RESOLVED_RECORDS}"
MAPPED_RECORDS = "SELECT r.*, new_e_code AS employee_id FROM crm_records r JOIN crm_mapping m ON m.employee_id = eng_id"
UNMAPPED_RECORDS = "SELECT * FROM crm_records WHERE eng_id NOT IN (SELECT employee_id FROM crm_mapping)"
MAPPING_KEYS = """
SELECT 'sales' AS app, sales_id AS login FROM sales_mapping UNION SELECT 'crm', employee_id FROM crm_mapping
"""
WEEK_OF_CRM_DAYS = build_crm_days_sql(
    f"TIMESTAMP '{sample.CRM_MORNING_RUN}'",
    "punch_date BETWEEN DATE '2024-03-07' AND DATE '2024-03-13'",
)
