"""DuckDB reference SQL for the final output of the streaming queries. Newly generated ids are omitted."""

from shiftledger.queries.jobs_sql import (
    INGESTED_ACTIVITIES,
    LOG_AFTER_RESYNC,
    OUTBOX_COLUMNS,
    UNSENT_PUNCHES,
)
from shiftledger.queries.shared_sql import (
    EMPLOYEE_PUNCHES,
    IS_ELIGIBLE,
    LOG_COLUMNS,
    PUBLISHED_SHIFTS,
    SOURCE_ROWS,
    build_unpivot_punches_sql,
)
from shiftledger.queries.steps_sql import PAIRS_FILLED_OR_DROPPED

SYNCED_LOG = f"SELECT * EXCLUDE (outcome) FROM ({LOG_AFTER_RESYNC})"

FINAL_OUTBOX = f"SELECT * FROM hr_outbox UNION ALL BY NAME SELECT {OUTBOX_COLUMNS} FROM {UNSENT_PUNCHES}"

RELAYED_EXPORTS = f"""
SELECT shard_month, frt_log_id, left(user_id, 5) AS empid, log_date AS punch_date_time, '0' AS is_read
FROM (
    SELECT {LOG_COLUMNS} FROM {UNSENT_PUNCHES}
    UNION ALL
    SELECT * FROM {SOURCE_ROWS} ANTI JOIN punch_log USING (shard_month, frt_log_id)
)
WHERE {IS_ELIGIBLE}
"""

OVERDUE_EXPORTS = f"""
SELECT log_id, user_id, frt_created_date + INTERVAL 17 MINUTE AS due_at, min(rp_created_date) AS exported_at
FROM punch_log LEFT JOIN hr_outbox ON id = log_id
WHERE {IS_ELIGIBLE} AND frt_created_date IS NOT NULL
GROUP BY ALL HAVING exported_at IS NULL OR exported_at > due_at
"""

ACTIVITY_VERSIONS = (
    f"SELECT DISTINCT * EXCLUDE (created_at, updated_at) FROM ({INGESTED_ACTIVITIES})"
)

LIVE_SALES_DAYS = f"""
SELECT user_erp_id, punch_date, day_start_type, employee_id, in_time, out_time FROM ({PAIRS_FILLED_OR_DROPPED})
"""

UNSEEN_CRM_PUNCHES = f"SELECT * FROM {build_unpivot_punches_sql(PUBLISHED_SHIFTS)} EXCEPT SELECT user_id, log_date FROM device_logs"

TERMINAL_LOAD = """
SELECT device_id, time_bucket(INTERVAL 5 MINUTE, log_date) AS window_start, count(*) AS punches,
       count(*) FILTER (lower(trim(c1, ' ')) = 'in') AS ins, count(*) FILTER (lower(trim(c1, ' ')) = 'out') AS outs
FROM device_logs WHERE device_id IS NOT NULL AND log_date IS NOT NULL GROUP BY ALL
"""

WORK_SESSIONS = f"""
WITH times AS (
    SELECT empid, log_date, count(*) AS copies,
           log_date > lag(log_date) OVER (PARTITION BY empid ORDER BY log_date) + INTERVAL 11 HOUR AS after_pause
    FROM {EMPLOYEE_PUNCHES} GROUP BY empid, log_date
)
SELECT empid, min(log_date) AS session_start, max(log_date) AS session_end, CAST(sum(copies) AS BIGINT) AS punches
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY empid ORDER BY log_date) AS session_no FROM times)
GROUP BY empid, session_no
"""

PRESENCE_BOARD = f"""
SELECT empid, direction, log_date AS last_punch, device_id
FROM {EMPLOYEE_PUNCHES} WHERE direction IS NOT NULL AND created_date >= log_date
QUALIFY row_number() OVER (PARTITION BY empid ORDER BY log_date DESC, shard_month DESC, device_log_id DESC) = 1
"""
