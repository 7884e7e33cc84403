"""DuckDB reference SQL for the batch job outputs. Newly generated ids are nondeterministic, so they are omitted."""

from shiftledger.queries import sample
from shiftledger.queries.shared_sql import (
    AS_OF,
    CURSOR,
    ENTRIES,
    VALID_FETCHES,
    HAS_VALID_TIMES,
    IS_ACTIVE,
    IS_ELIGIBLE,
    LANDED_ACTIVITIES,
    LATEST_ENTRIES,
    LOG_COLUMNS,
    MONTH_HIGH_WATER_MARK,
    OPEN_SHARD,
    PARSED_RECORDS,
    PUBLISHED_SHIFTS,
    SOURCE_ROWS,
    TIMELINES,
    UNADJUSTED_SHIFTS,
    build_day_pairs_sql,
    build_employee_day_pairs_sql,
    build_new_punches_sql,
    build_unpivot_punches_sql,
)

LOG_AFTER_POLL = f"""
WITH written AS (
    SELECT * FROM {SOURCE_ROWS} WHERE shard_month = {OPEN_SHARD} AND frt_log_id > {MONTH_HIGH_WATER_MARK}
    EXCEPT SELECT {LOG_COLUMNS} FROM punch_log
)
SELECT *, true AS is_written FROM written
UNION ALL
SELECT {LOG_COLUMNS}, false FROM punch_log ANTI JOIN written USING (shard_month, frt_log_id)
"""

LOG_AFTER_RESYNC = f"""
WITH unchanged AS (SELECT * FROM {SOURCE_ROWS} INTERSECT SELECT {LOG_COLUMNS} FROM punch_log)
SELECT s.*, CASE WHEN l.log_id IS NULL THEN 'inserted' WHEN u.frt_log_id IS NULL THEN 'replaced' ELSE 'unchanged' END
    AS outcome
FROM {SOURCE_ROWS} s
LEFT JOIN punch_log l USING (shard_month, frt_log_id)
LEFT JOIN unchanged u USING (shard_month, frt_log_id)
UNION ALL
SELECT {LOG_COLUMNS}, 'kept' FROM punch_log ANTI JOIN {SOURCE_ROWS} s USING (shard_month, frt_log_id)
"""

UTC_LOG = """
SELECT log_id, user_id, log_date - INTERVAL 330 MINUTE AS log_date_utc,
       frt_created_date - INTERVAL 330 MINUTE AS created_utc, CAST(log_date_utc AS DATE) AS utc_day
FROM punch_log
"""

DELIVERED_PUNCHES = """
SELECT coalesce(device_id, 0) AS device_id, coalesce(user_id, '') AS user_id,
       log_date - INTERVAL 330 MINUTE AS log_date, coalesce(log_type, '') AS log_type,
       frt_created_date - INTERVAL 330 MINUTE AS frt_created_date, frt_log_id
FROM punch_log
"""

DELIVERED_ACTIVITIES = """
SELECT * REPLACE (
    in_time - INTERVAL 330 MINUTE AS in_time, out_time - INTERVAL 330 MINUTE AS out_time,
    created_at - INTERVAL 330 MINUTE AS created_at, updated_at - INTERVAL 330 MINUTE AS updated_at
) FROM tasks
"""

HR_CORRECTIONS = f"""
SELECT id, empid, punch_date_time,
       CASE WHEN log_id IS NULL THEN 'review'
            WHEN ({IS_ELIGIBLE}) IS NOT TRUE THEN 'cancel'
            WHEN left(user_id, 5) <> empid OR log_date IS DISTINCT FROM punch_date_time THEN 'correct' END AS action,
       if(action = 'correct', left(user_id, 5), NULL) AS new_empid,
       if(action = 'correct', log_date, NULL) AS new_punch_date_time, {AS_OF} AS issued_at
FROM (SELECT DISTINCT id, empid, punch_date_time FROM hr_outbox)
LEFT JOIN (SELECT log_id, shard_month, frt_log_id FROM punch_log) ON log_id = id
LEFT JOIN {SOURCE_ROWS} USING (shard_month, frt_log_id)
WHERE action IS NOT NULL
"""

UNSENT_PUNCHES = f"""(
    SELECT * FROM punch_log WHERE log_id > {CURSOR} AND {IS_ELIGIBLE} AND log_id NOT IN (SELECT id FROM hr_outbox)
)"""
OUTBOX_COLUMNS = f"""log_id AS id, left(user_id, 5) AS empid, log_date AS punch_date_time,
    {AS_OF} AS rp_created_date, {AS_OF} AS record_last_updated, '0' AS is_read"""

EXPORTED_ROWS = f"""
SELECT {OUTBOX_COLUMNS}, (SELECT max(log_id) FROM punch_log WHERE {IS_ELIGIBLE}) AS cursor_after FROM {UNSENT_PUNCHES}
"""

_CATCH_UP_PUNCHES = f"""(
    SELECT {LOG_COLUMNS} FROM {UNSENT_PUNCHES}
    UNION ALL
    SELECT * FROM {SOURCE_ROWS} s
    WHERE {IS_ELIGIBLE}
      AND frt_log_id > (SELECT coalesce(max(l.frt_log_id), 0) FROM punch_log l WHERE l.shard_month = s.shard_month)
)"""

CATCH_UP_EXPORTS = f"""
SELECT shard_month, frt_log_id, left(user_id, 5) AS empid, log_date AS punch_date_time,
       {AS_OF} AS rp_created_date, '0' AS is_read
FROM {_CATCH_UP_PUNCHES}
"""

REFRESHED_ROSTER = f"""
SELECT * EXCLUDE (payload_id, fetched_at, entry_no), {AS_OF} AS created_at, {AS_OF} AS updated_at
FROM {LATEST_ENTRIES} WHERE {IS_ACTIVE}
UNION ALL BY NAME
SELECT * FROM roster WHERE NOT EXISTS {VALID_FETCHES}
"""

INGESTED_ACTIVITIES = f"SELECT * FROM {LANDED_ACTIVITIES} WHERE user_erp_id IN (SELECT user_erp_id FROM roster)"


def build_sales_days_sql(as_of: str, condition: str) -> str:
    return f"""
    SELECT employee_id, coalesce(p.in_time, p.out_time, {as_of}) AS in_time,
           coalesce(p.out_time, p.in_time, {as_of}) AS out_time, {as_of} AS created_at, {as_of} AS updated_at
    FROM {build_employee_day_pairs_sql()} p WHERE {condition}
    """


def build_crm_days_sql(as_of: str, condition: str) -> str:
    return f"""
    SELECT employee_id, in_time, out_time, {as_of} AS created_at, {as_of} AS updated_at
    FROM {PUBLISHED_SHIFTS} WHERE {condition}
    """


def build_inserted_punches_sql(pairs_sql: str, condition: str, as_of: str) -> str:
    punches_sql = build_new_punches_sql(build_unpivot_punches_sql(pairs_sql, condition))
    return f"SELECT *, {as_of} AS created_date, {OPEN_SHARD} AS shard_month FROM {punches_sql}"


EVENING_SALES_DAYS = build_sales_days_sql(
    f"TIMESTAMP '{sample.SALES_EVENING_RUN}'", "punch_date >= DATE '2024-03-07'"
)
MORNING_SALES_PUNCHES = build_inserted_punches_sql(
    build_employee_day_pairs_sql(),
    "punch_date >= DATE '2024-03-06'",
    f"TIMESTAMP '{sample.SALES_MORNING_RUN}'",
)
EVENING_CRM_DAYS = build_crm_days_sql(
    f"TIMESTAMP '{sample.CRM_EVENING_RUN}'", "punch_date >= DATE '2024-03-14'"
)
MORNING_CRM_PUNCHES = build_inserted_punches_sql(
    PUBLISHED_SHIFTS,
    "punch_date = DATE '2024-03-13'",
    f"TIMESTAMP '{sample.CRM_MORNING_RUN}'",
)

_SINCE_YESTERDAY = "punch_date >= DATE '2024-03-13'"
_ALL_TASKS_CTE = f"""all_tasks AS MATERIALIZED (
    SELECT * FROM tasks
    UNION ALL BY NAME
    SELECT * FROM {LANDED_ACTIVITIES} WHERE user_erp_id IN (SELECT user_erp_id FROM ({REFRESHED_ROSTER}))
)"""

FIELD_SALES_PUNCHES = f"WITH {_ALL_TASKS_CTE} {build_inserted_punches_sql(build_employee_day_pairs_sql('all_tasks'), _SINCE_YESTERDAY, AS_OF)}"

DAILY_CYCLE_EXPORTS = f"""
WITH {_ALL_TASKS_CTE},
from_sales AS {build_new_punches_sql(build_unpivot_punches_sql(build_employee_day_pairs_sql("all_tasks"), _SINCE_YESTERDAY))},
from_crm AS (
    SELECT * FROM {build_new_punches_sql(build_unpivot_punches_sql(PUBLISHED_SHIFTS, _SINCE_YESTERDAY))} EXCEPT SELECT * FROM from_sales
)
SELECT left(user_id, 5) AS empid, log_date AS punch_date_time, origin, {AS_OF} AS rp_created_date, '0' AS is_read
FROM (
    SELECT user_id, log_date, 'earlier' AS origin FROM {_CATCH_UP_PUNCHES}
    UNION ALL SELECT *, 'sales' FROM from_sales
    UNION ALL SELECT *, 'crm' FROM from_crm
)
WHERE {IS_ELIGIBLE}
"""

MERGED_FIELD_DAYS = f"""
SELECT a.*, CASE WHEN b.user_erp_id IS NULL THEN 'inserted'
                 WHEN a.in_time IS DISTINCT FROM b.in_time OR a.out_time IS DISTINCT FROM b.out_time THEN 'updated'
                 ELSE 'unchanged' END AS outcome
FROM {build_day_pairs_sql()} a
LEFT JOIN {build_day_pairs_sql(f"(SELECT * FROM tasks WHERE created_at < TIMESTAMP '{sample.FIRST_MERGE}')")} b
    USING (user_erp_id, punch_date, day_start_type)
"""

COMPACTED_TASKS = """
SELECT user_erp_id, punch_date, transaction_id, day_start_type, in_time, out_time, activity_type, latitude, longitude,
       min(created_at) AS created_at, max(updated_at) AS updated_at, count(*) AS copies
FROM tasks GROUP BY ALL
"""

REJECTED_TIMELINES = f"""
WITH replies AS MATERIALIZED (SELECT * EXCLUDE (activities) FROM {TIMELINES})
SELECT payload_id, user_erp_id, punch_date, reason, EXISTS (
    SELECT 1 FROM replies later
    WHERE later.reason IS NULL AND later.user_erp_id = r.user_erp_id AND later.punch_date = r.punch_date
      AND later.fetched_at > r.fetched_at
) AS is_refetched
FROM replies r WHERE reason IS NOT NULL
"""

ROSTER_PERIODS = f"""
WITH fetches AS (SELECT fetched_at, row_number() OVER (ORDER BY fetched_at) AS fetch_no FROM {VALID_FETCHES}),
states AS (
    SELECT user_erp_id, fetch_no, user_status, manager_erp_id, user_designation
    FROM {ENTRIES} JOIN fetches USING (fetched_at) WHERE user_erp_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY user_erp_id, fetch_no
        ORDER BY last_updated_at_as_epoch_time DESC, user_status, manager_erp_id, user_designation
    ) = 1
),
periods AS (
    SELECT * EXCLUDE (fetch_no), min(fetch_no) AS first_no, max(fetch_no) AS last_no
    FROM (
        SELECT *, fetch_no - row_number() OVER (
            PARTITION BY user_erp_id, user_status, manager_erp_id, user_designation ORDER BY fetch_no
        ) AS island
        FROM states
    ) GROUP BY ALL
)
SELECT user_erp_id, opening.fetched_at AS valid_from, closing.fetched_at AS valid_to,
       user_status, manager_erp_id, user_designation
FROM periods
JOIN fetches opening ON opening.fetch_no = first_no
LEFT JOIN fetches closing ON closing.fetch_no = last_no + 1
"""

REJECTED_CRM_RECORDS = f"""
SELECT eng_id, punch_date, in_time, out_time,
       CASE WHEN started IS NULL THEN 'bad_in_time' WHEN ended IS NULL THEN 'bad_out_time' ELSE 'zero_time' END
           AS reason
FROM {PARSED_RECORDS} WHERE NOT coalesce({HAS_VALID_TIMES}, false)
"""

CRM_DAY_HISTORY = f"SELECT * FROM {PUBLISHED_SHIFTS}"

CRM_REPAIRS = f"""
SELECT shard_month, device_log_id, user_id, log_date AS old_log_date, log_date + INTERVAL 330 MINUTE AS new_log_date
FROM device_logs d
WHERE device_id IS NULL AND EXISTS (
    SELECT 1 FROM {build_unpivot_punches_sql(UNADJUSTED_SHIFTS)} p
    WHERE p.user_id = d.user_id AND p.log_date = d.log_date + INTERVAL 330 MINUTE
)
"""

PUNCH_HISTORY = f"""
SELECT user_id, log_date, ['shard', 'sales', 'crm'][min(source)] AS origin,
       bool_or(source = 1) AS in_shard, bool_or(source = 2) AS in_sales, bool_or(source = 3) AS in_crm
FROM (
    SELECT user_id, log_date, 1 AS source FROM device_logs WHERE user_id IS NOT NULL AND log_date IS NOT NULL
    UNION ALL SELECT *, 2 FROM {build_unpivot_punches_sql(build_employee_day_pairs_sql())}
    UNION ALL SELECT *, 3 FROM {build_unpivot_punches_sql(PUBLISHED_SHIFTS)}
)
GROUP BY user_id, log_date
"""
