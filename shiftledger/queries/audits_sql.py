"""DuckDB reference SQL for the audit queries."""

from shiftledger.queries.shared_sql import (
    AS_OF,
    CURSOR,
    ENTRIES,
    VALID_FETCHES,
    HAS_VALID_TIMES,
    IN_CANDIDATE,
    IS_ACTIVE,
    IS_ELIGIBLE,
    LANDED_ACTIVITIES,
    LATEST_ENTRIES,
    MONTH_HIGH_WATER_MARK,
    OPEN_SHARD,
    OUT_CANDIDATE,
    PAGES,
    RESOLVED_RECORDS,
    SOURCE_ROWS,
    TIMELINES,
    build_activity_time_sql,
    build_day_pairs_sql,
    build_seconds_between_sql,
    build_time_status_sql,
)

HIGH_WATER_MARKS = """
WITH marks AS (
    SELECT shard_month,
           (SELECT coalesce(max(frt_log_id), 0) FROM punch_log
            WHERE log_date > CAST(s.shard_month || '-01' AS TIMESTAMP)) AS date_mark,
           (SELECT coalesce(max(frt_log_id), 0) FROM punch_log l WHERE l.shard_month = s.shard_month) AS shard_mark
    FROM (SELECT DISTINCT shard_month FROM device_logs) s
)
SELECT shard_month, date_mark, shard_mark,
       count(*) FILTER (device_log_id > date_mark) AS above_date_mark,
       count(*) FILTER (device_log_id > shard_mark) AS above_shard_mark
FROM device_logs JOIN marks USING (shard_month) GROUP BY ALL
"""

NEXT_PAGE = f"""
SELECT row_number() OVER (ORDER BY frt_log_id) AS page_position, * EXCLUDE (shard_month)
FROM {SOURCE_ROWS} WHERE shard_month = {OPEN_SHARD} AND frt_log_id > {MONTH_HIGH_WATER_MARK}
ORDER BY frt_log_id LIMIT 20000
"""

LOG_DISCREPANCIES = f"""
WITH compared AS (
    SELECT shard_month, frt_log_id, s.frt_log_id IS NOT NULL AS in_source, l.log_id IS NOT NULL AS in_log,
           concat_ws(',',
               if(s.device_id IS DISTINCT FROM l.device_id, 'device_id', NULL),
               if(s.user_id IS DISTINCT FROM l.user_id, 'user_id', NULL),
               if(s.log_date IS DISTINCT FROM l.log_date, 'log_date', NULL),
               if(s.log_type IS DISTINCT FROM l.log_type, 'log_type', NULL),
               if(s.frt_created_date IS DISTINCT FROM l.frt_created_date, 'frt_created_date', NULL)) AS unequal
    FROM {SOURCE_ROWS} s FULL JOIN punch_log l USING (shard_month, frt_log_id)
)
SELECT shard_month, frt_log_id,
       CASE WHEN NOT in_source THEN 'orphan' WHEN in_log THEN 'differs'
            WHEN frt_log_id < mark THEN 'skipped' ELSE 'pending' END AS problem,
       if(in_source AND in_log, unequal, '') AS differing_columns
FROM compared LEFT JOIN (SELECT shard_month, max(frt_log_id) AS mark FROM punch_log GROUP BY ALL) USING (shard_month)
WHERE NOT in_source OR NOT in_log OR unequal <> ''
"""

GAP_RANGES = f"""
SELECT shard_month, min(frt_log_id) AS first_id, max(frt_log_id) AS last_id, count(*) AS missing_rows,
       bool_or(is_last) AS is_tail
FROM (
    SELECT shard_month, frt_log_id, log_id,
           count(log_id) OVER (PARTITION BY shard_month ORDER BY frt_log_id) AS logged_before,
           frt_log_id = max(frt_log_id) OVER (PARTITION BY shard_month) AS is_last
    FROM {SOURCE_ROWS} LEFT JOIN punch_log USING (shard_month, frt_log_id)
)
WHERE log_id IS NULL GROUP BY shard_month, logged_before
"""

DUPLICATE_PUNCHES = """
SELECT shard_month, device_log_id, user_id, log_date,
       first_value(shard_month) OVER copies AS original_shard_month,
       first_value(device_log_id) OVER copies AS original_id,
       shard_month <> original_shard_month AS is_cross_shard
FROM device_logs WHERE user_id IS NOT NULL AND log_date IS NOT NULL
WINDOW copies AS (PARTITION BY user_id, log_date ORDER BY shard_month, device_log_id)
QUALIFY row_number() OVER copies > 1
"""

OUTBOX_DISCREPANCIES = f"""
WITH eligible AS (SELECT * FROM punch_log WHERE {IS_ELIGIBLE}),
problems AS (
    SELECT log_id AS id, 'missing' AS problem FROM eligible
    WHERE log_id <= {CURSOR} AND log_id NOT IN (SELECT id FROM hr_outbox)
    UNION SELECT id, 'repeated' FROM hr_outbox GROUP BY id HAVING count(*) > 1
    UNION SELECT id, 'ahead_of_cursor' FROM hr_outbox WHERE id > {CURSOR}
    UNION SELECT id, 'orphan' FROM hr_outbox WHERE id NOT IN (SELECT log_id FROM eligible)
    UNION SELECT id, 'differs' FROM hr_outbox JOIN eligible ON log_id = id
    WHERE empid <> left(user_id, 5) OR punch_date_time IS DISTINCT FROM log_date
)
SELECT id, problem, (SELECT count(*) FROM hr_outbox o WHERE o.id = p.id) AS outbox_rows FROM problems p
"""

DELIVERY_FUNNEL = f"""
SELECT CAST(frt_created_date AS DATE) AS arrival_day, if(device_id IS NULL, 'app', 'terminal') AS origin,
       count(*) AS eligible, count(log_id) AS logged,
       count(*) FILTER (log_id IN (SELECT id FROM hr_outbox)) AS exported,
       count(*) FILTER (log_id IN (SELECT id FROM hr_outbox WHERE is_read = '1')) AS read_by_hr
FROM {SOURCE_ROWS} LEFT JOIN (SELECT shard_month, frt_log_id, log_id FROM punch_log) USING (shard_month, frt_log_id)
WHERE {IS_ELIGIBLE} GROUP BY 1, 2
"""

EXPORT_LATENCIES = f"""
WITH latencies AS (
    SELECT CAST(frt_created_date AS DATE) AS arrival_day, if(device_id IS NULL, 'app', 'terminal') AS origin,
           {build_seconds_between_sql("frt_created_date", "exported_at")} AS latency
    FROM punch_log JOIN (SELECT id, min(rp_created_date) AS exported_at FROM hr_outbox GROUP BY id) ON id = log_id
    WHERE frt_created_date IS NOT NULL
)
SELECT arrival_day, origin, count(*) AS punches,
       list(latency ORDER BY latency)[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list(latency ORDER BY latency)[(count(*) * 95 + 99) // 100] AS p95_seconds,
       max(latency) AS max_seconds, count(*) FILTER (latency > 1020) AS overdue
FROM latencies GROUP BY arrival_day, origin
"""

UNREAD_BACKLOG = """
WITH movements AS (
    SELECT date_trunc('hour', rp_created_date) AS hour_start, 1 AS change FROM hr_outbox
    UNION ALL
    SELECT date_trunc('hour', greatest(rp_created_date, coalesce(record_last_updated, rp_created_date))), -1
    FROM hr_outbox WHERE is_read = '1'
)
SELECT hour_start, count(*) FILTER (change = 1) AS rows_added, count(*) FILTER (change = -1) AS rows_read,
       CAST(sum(sum(change)) OVER (ORDER BY hour_start) AS BIGINT) AS unread
FROM movements GROUP BY hour_start
"""

ID_COLLISIONS = f"""
SELECT *, badges = [empid, empid || 'T'] AS only_t_suffix
FROM (
    SELECT left(user_id, 5) AS empid, list_sort(list(DISTINCT user_id)) AS badges, count(*) AS punches,
           count(*) FILTER (length(user_id) > 5) AS cut_punches
    FROM punch_log WHERE {IS_ELIGIBLE} GROUP BY 1 HAVING count(DISTINCT user_id) > 1
)
"""

UPLOAD_HEALTH = """
SELECT device_id, CAST(created_date AS DATE) AS upload_day, count(*) AS punches,
       count(*) FILTER (log_date IS NULL) AS undated,
       count(*) FILTER (created_date < log_date) AS clock_ahead,
       count(*) FILTER (created_date BETWEEN log_date AND log_date + INTERVAL 5 MINUTE) AS prompt,
       count(*) FILTER (created_date > log_date + INTERVAL 5 MINUTE AND created_date <= log_date + INTERVAL 30 DAY)
           AS late,
       count(*) FILTER (created_date > log_date + INTERVAL 30 DAY) AS clock_behind
FROM device_logs WHERE device_id IS NOT NULL AND created_date IS NOT NULL GROUP BY ALL
"""

CLOCK_REPAIRS = """
SELECT shard_month, device_log_id, device_id, log_date,
       make_timestamp(epoch_us(log_date) + min(epoch_us(created_date) - epoch_us(log_date)) OVER fault) AS likely_time,
       count(*) OVER fault AS supporting_punches
FROM device_logs
WHERE device_id IS NOT NULL AND created_date NOT BETWEEN log_date AND log_date + INTERVAL 30 DAY
WINDOW fault AS (PARTITION BY device_id, CAST(created_date AS DATE), year(log_date), log_date > created_date)
"""

OUTAGES = """
WITH silences AS (
    SELECT device_id, created_date AS silent_until,
           lag(created_date) OVER (PARTITION BY device_id ORDER BY created_date) AS silent_from
    FROM (SELECT DISTINCT device_id, created_date FROM device_logs WHERE created_date IS NOT NULL)
)
SELECT s.device_id, silent_from, silent_until, count(*) AS held_punches, min(log_date) AS oldest_held
FROM silences s JOIN device_logs d ON d.device_id = s.device_id AND created_date = silent_until
WHERE log_date > silent_from AND log_date < silent_until - INTERVAL 1 HOUR
GROUP BY ALL
"""

_MAPPING_ENTRIES_CTE = """entries AS (
    SELECT 'sales' AS app, sales_id AS login, new_e_code AS code FROM sales_mapping
    UNION ALL SELECT 'crm', employee_id, new_e_code FROM crm_mapping
)"""

MAPPING_CONFLICTS = f"""
WITH {_MAPPING_ENTRIES_CTE}, keyed AS (SELECT * FROM entries WHERE login IS NOT NULL)
SELECT app, 'several_codes' AS problem, login AS subject, count(*) AS mapping_rows
FROM keyed GROUP BY app, login HAVING count(DISTINCT code) > 1
UNION ALL
SELECT app, 'null_code', login, count(*) FROM keyed GROUP BY app, login HAVING count(code) < count(*)
UNION ALL
SELECT app, 'repeated_row', login, count(*) FROM keyed GROUP BY app, login HAVING count(DISTINCT [code]) < count(*)
UNION ALL
SELECT app, 'shared_code', code, count(*) FROM entries WHERE code IS NOT NULL
GROUP BY app, code HAVING count(DISTINCT login) > 1
UNION ALL
SELECT app, 'null_key', '', count(*) FROM entries WHERE login IS NULL GROUP BY app
"""

_NORMALIZED_LOGIN_TEMPLATE = "translate(trim({}.login, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

UNMAPPED_LOGINS = f"""
WITH {_MAPPING_ENTRIES_CTE},
logins AS (
    SELECT app, login, count(*) AS source_rows, count(DISTINCT punch_date) AS work_days,
           min(punch_date) AS first_day, max(punch_date) AS last_day
    FROM (
        SELECT 'sales' AS app, user_erp_id AS login, punch_date FROM tasks
        UNION ALL SELECT 'crm', eng_id, punch_date FROM crm_records
    ) ANTI JOIN entries USING (app, login)
    WHERE login IS NOT NULL GROUP BY app, login
)
SELECT *, left(login, 1) IN ('5', '6', '7') AS reaches_hr,
       (SELECT min(e.login) FROM entries e WHERE e.app = l.app AND {_NORMALIZED_LOGIN_TEMPLATE.format("e")} = {_NORMALIZED_LOGIN_TEMPLATE.format("l")})
           AS near_key
FROM logins l
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {_MAPPING_ENTRIES_CTE},
pairs AS (SELECT app || ':' || login AS a, 'code:' || code AS b FROM entries),
links AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
reach(member_id, other) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION
    SELECT member_id, b FROM reach JOIN links ON a = other WHERE b IS NOT NULL
)
SELECT member_id, min(other) AS cluster_id, count(*) AS cluster_size,
       count(*) FILTER (starts_with(other, 'code:')) AS cluster_codes
FROM reach GROUP BY member_id
"""

FETCH_AUDIT = f"""
WITH fetches AS (
    SELECT fetched_at, count(*) AS pages, count(*) FILTER (NOT is_sound) AS bad_pages, bool_and(is_sound) AS is_good
    FROM {PAGES} GROUP BY fetched_at
)
SELECT fetched_at, pages, bad_pages, is_good, count(entry_no) AS entries,
       count(*) FILTER ({IS_ACTIVE}) AS active_entries, count(DISTINCT user_erp_id) FILTER ({IS_ACTIVE}) AS active_ids
FROM fetches LEFT JOIN {ENTRIES} USING (fetched_at) GROUP BY ALL
"""

_IS_LATEST = """row_number() OVER (
    PARTITION BY user_erp_id ORDER BY last_updated_at_as_epoch_time DESC, manager_erp_id, user_designation
) = 1"""

ROSTER_CHANGES = f"""
WITH o AS (SELECT * FROM roster QUALIFY {_IS_LATEST}),
n AS (SELECT * FROM {LATEST_ENTRIES} WHERE {IS_ACTIVE} QUALIFY {_IS_LATEST})
SELECT user_erp_id,
       CASE WHEN o.user_erp_id IS NULL THEN 'joined' WHEN n.user_erp_id IS NULL THEN 'left' ELSE 'reassigned' END
           AS movement,
       o.manager_erp_id AS old_manager_erp_id, n.manager_erp_id AS new_manager_erp_id,
       o.user_designation AS old_designation, n.user_designation AS new_designation
FROM o FULL JOIN n USING (user_erp_id)
WHERE (o.manager_erp_id IS DISTINCT FROM n.manager_erp_id OR o.user_designation IS DISTINCT FROM n.user_designation)
  AND EXISTS {VALID_FETCHES}
"""

INACTIVE_FIELD_DAYS = f"""
WITH entries AS (
    SELECT fetched_at, e ->> 'UserErpId' AS user_erp_id, e ->> 'UserStatus' AS user_status, true AS is_listed
    FROM (SELECT fetched_at, unnest(entries) AS e FROM {PAGES} WHERE is_sound)
),
days AS (
    SELECT user_erp_id, punch_date, task_rows, max(fetched_at) AS fetched_at
    FROM (SELECT user_erp_id, punch_date, count(*) AS task_rows FROM tasks GROUP BY ALL)
    JOIN {VALID_FETCHES} ON CAST(fetched_at AS DATE) <= punch_date
    GROUP BY ALL
)
SELECT user_erp_id, punch_date, fetched_at, if(count(is_listed) = 0, 'unlisted', 'not_active') AS reason, task_rows
FROM days LEFT JOIN entries USING (fetched_at, user_erp_id)
GROUP BY user_erp_id, punch_date, fetched_at, task_rows HAVING count(*) FILTER (user_status = 'Active') = 0
"""

TIMELINE_COVERAGE = """
SELECT user_erp_id, punch_date, count(payload_id) OVER (PARTITION BY user_erp_id, punch_date) AS replies,
       fetched_at AS last_fetched_at, payload_id AS last_payload_id, body AS last_body
FROM (
    SELECT DISTINCT user_erp_id, unnest([DATE '2024-03-12', DATE '2024-03-13', DATE '2024-03-14']) AS punch_date
    FROM roster
) LEFT JOIN timeline_payloads USING (user_erp_id, punch_date)
QUALIFY row_number() OVER (PARTITION BY user_erp_id, punch_date ORDER BY fetched_at DESC, payload_id DESC) = 1
"""

MISSED_FETCHES = f"""
WITH first_reply AS (SELECT least(min(fetched_at), {AS_OF}) AS landed FROM timeline_payloads),
days AS (
    SELECT CAST(unnest(generate_series(CAST(landed AS DATE) - 4, {AS_OF}, INTERVAL 1 DAY)) AS DATE) AS punch_date
    FROM first_reply
),
requests AS (
    SELECT *, coalesce(lead(due_at) OVER (PARTITION BY user_erp_id, punch_date ORDER BY due_at), 'infinity') AS next_due
    FROM (
        SELECT *, punch_date + to_minutes(unnest([480, 1215, 1230, 1770, 1800, 3120, 3150])) AS due_at
        FROM (SELECT DISTINCT user_erp_id, punch_date FROM roster, days)
    )
)
SELECT r.user_erp_id, r.punch_date, due_at, count(payload_id) > 0 AS is_made_up
FROM requests r LEFT JOIN timeline_payloads p
    ON p.user_erp_id = r.user_erp_id AND p.punch_date = r.punch_date AND fetched_at BETWEEN due_at AND {AS_OF}
WHERE due_at BETWEEN (SELECT max(due_at) FROM requests, first_reply WHERE due_at <= landed) AND {AS_OF}
GROUP BY 1, 2, 3 HAVING count(*) FILTER (fetched_at < next_due) = 0
"""

ACTIVITY_TIMES = f"""
WITH activities AS (
    SELECT payload_id, unnest(activities) AS e, CAST(generate_subscripts(activities, 1) AS INTEGER) AS activity_no
    FROM {TIMELINES} WHERE coalesce(reason, 'bad_time') = 'bad_time'
)
SELECT *, {build_time_status_sql("raw_text")} AS status, {build_activity_time_sql("raw_text")} AS parsed_time
FROM (
    SELECT payload_id, activity_no, 'in' AS side, e ->> 'InTime' AS raw_text FROM activities
    UNION ALL SELECT payload_id, activity_no, 'out', e ->> 'OutTime' FROM activities
)
"""

REFETCH_YIELD = """
SELECT CAST(CAST(created_at AS DATE) - punch_date AS INTEGER) AS day_offset,
       strftime(time_bucket(INTERVAL 15 MINUTE, created_at), '%H:%M') AS slot,
       count(*) AS loaded_rows, count(*) FILTER (copy_no = 1) AS new_versions,
       count(DISTINCT (user_erp_id, punch_date)) FILTER (copy_no = 1) AS changed_days
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_erp_id, punch_date, transaction_id, day_start_type, in_time, out_time, activity_type,
                     latitude, longitude
        ORDER BY created_at
    ) AS copy_no
    FROM tasks
)
GROUP BY 1, 2
"""

ACTIVITY_REVISIONS = """
WITH loads AS (
    SELECT user_erp_id, punch_date, transaction_id, created_at AS changed_at, max(out_time) AS new_out_time
    FROM tasks WHERE transaction_id <> 0 GROUP BY ALL
),
steps AS (
    SELECT *, lag(new_out_time) OVER history AS old_out_time FROM loads
    WINDOW history AS (PARTITION BY user_erp_id, punch_date, transaction_id ORDER BY changed_at)
    QUALIFY row_number() OVER history > 1
)
SELECT *, CASE WHEN old_out_time IS NULL THEN 'closed' WHEN new_out_time IS NULL THEN 'reopened' ELSE 'corrected' END
    AS revision
FROM steps WHERE old_out_time IS DISTINCT FROM new_out_time
"""

SUPERSEDED_PUNCHES = f"""
WITH runs AS (
    SELECT *, unnest([punch_date + TIME '09:30:00', punch_date + TIME '20:59:00', punch_date + 1 + TIME '06:03:00'])
        AS run
    FROM tasks
),
published AS (
    SELECT user_erp_id, punch_date, day_start_type, run,
           unnest([min({IN_CANDIDATE}), max({OUT_CANDIDATE})]) AS punch_time
    FROM runs WHERE created_at <= run GROUP BY user_erp_id, punch_date, day_start_type, run
)
SELECT user_erp_id, punch_date, day_start_type, punch_time, min(run) AS first_run
FROM published JOIN {build_day_pairs_sql()} USING (user_erp_id, punch_date, day_start_type)
WHERE punch_time IS NOT NULL AND punch_time IS DISTINCT FROM in_time AND punch_time IS DISTINCT FROM out_time
GROUP BY ALL
"""

CRM_PUBLISHING_COUNTS = f"""
SELECT punch_date, source_rows, count(*) FILTER (is_mapped) AS mapped_rows,
       count(*) FILTER (NOT is_mapped) AS unmapped_rows, count(is_mapped) AS total_rows,
       count(is_mapped) - count(*) FILTER ({HAS_VALID_TIMES}) AS skipped_rows,
       count(*) FILTER ({HAS_VALID_TIMES}) AS written_rows
FROM (SELECT punch_date, count(*) AS source_rows FROM crm_records WHERE punch_date IS NOT NULL GROUP BY ALL)
LEFT JOIN {RESOLVED_RECORDS} USING (punch_date)
GROUP BY punch_date, source_rows
"""

_ARRIVAL_TIME_COLUMNS = {
    "device_logs": "created_date",
    "punch_log": "frt_created_date",
    "hr_outbox": "rp_created_date",
    "roster_payloads": "fetched_at",
    "roster": "updated_at",
    "timeline_payloads": "fetched_at",
    "tasks": "updated_at",
    "crm_records": "CAST(punch_date AS TIMESTAMP)",
}
TABLE_FRESHNESS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS total_rows, count(*) FILTER ({arrival} > {AS_OF}) AS future_rows,
           max({arrival}) FILTER ({arrival} <= {AS_OF}) AS last_arrival,
           {build_seconds_between_sql("last_arrival", AS_OF)} AS age_seconds,
           coalesce(last_arrival < {AS_OF} - INTERVAL 36 HOUR, true) AS is_stale
    FROM {table}
    """ for table, arrival in _ARRIVAL_TIME_COLUMNS.items())

_NOT_NULL_COLUMNS = {
    "device_logs": "shard_month device_log_id",
    "punch_log": "log_id shard_month frt_log_id",
    "hr_outbox": "id rp_created_date",
    "roster_payloads": "payload_id fetched_at",
    "timeline_payloads": "payload_id user_erp_id punch_date fetched_at",
    "tasks": "user_erp_id punch_date day_start_type created_at",
}
_UNIQUE_KEYS = [
    ("device_logs", "shard_month, device_log_id"),
    ("punch_log", "log_id"),
    ("punch_log", "shard_month, frt_log_id"),
    ("timeline_payloads", "payload_id"),
]
_IS_INVALID_SHARD_MONTH = (
    "NOT regexp_full_match(shard_month, '[0-9]{4}-(0[1-9]|1[012])')"
)
_ROW_CONSTRAINT_CHECKS = [
    *(
        (table, f"{name} is filled", f"{name} IS NULL")
        for table, names in _NOT_NULL_COLUMNS.items()
        for name in names.split()
    ),
    *(
        (table, f"{key} is unique", f"row_number() OVER (PARTITION BY {key}) > 1")
        for table, key in _UNIQUE_KEYS
    ),
    *(
        (table, "shard_month is a month", _IS_INVALID_SHARD_MONTH)
        for table in ("device_logs", "punch_log")
    ),
]
TABLE_INTEGRITY = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) FILTER (violates) AS violations
    FROM (SELECT {condition} AS violates FROM {table})
    """ for table, rule, condition in _ROW_CONSTRAINT_CHECKS)

MISDIRECTED_TIMELINES = f"""
WITH headers AS (
    SELECT payload_id, user_erp_id, punch_date, fetched_at, nullif(document ->> 'ErpId', '') AS named_user,
           nullif(left(document ->> 'Date', 10), '') AS named_day, CAST(len(activities) AS INTEGER) AS activities
    FROM {TIMELINES} WHERE coalesce(reason, 'bad_time') = 'bad_time'
)
SELECT *, 'other_user' AS problem FROM headers WHERE named_user <> user_erp_id
UNION ALL
SELECT *, 'other_day' FROM headers WHERE named_day <> strftime(punch_date, '%Y-%m-%d')
"""

WITHDRAWN_ACTIVITIES = f"""
WITH sightings AS MATERIALIZED (SELECT * FROM tasks UNION ALL BY NAME SELECT * FROM {LANDED_ACTIVITIES}),
loads AS (
    SELECT user_erp_id, punch_date, max(updated_at) AS last_load
    FROM (
        SELECT user_erp_id, punch_date, updated_at FROM sightings
        UNION ALL
        SELECT user_erp_id, punch_date, fetched_at FROM {TIMELINES}
        WHERE reason IS NULL AND json_type(document, '$.UserTimelineDay') = 'ARRAY'
    ) GROUP BY user_erp_id, punch_date
),
activities AS (
    SELECT user_erp_id, punch_date, day_start_type, transaction_id,
           max(max(updated_at)) OVER (PARTITION BY user_erp_id, punch_date, transaction_id) AS last_seen, last_load,
           min({IN_CANDIDATE}) AS own_in, max({OUT_CANDIDATE}) AS own_out
    FROM sightings JOIN loads USING (user_erp_id, punch_date)
    GROUP BY user_erp_id, punch_date, day_start_type, transaction_id, last_load
)
SELECT * EXCLUDE (own_in, own_out),
       (own_in < coalesce(min(own_in) FILTER (last_seen = last_load) OVER field_day, 'infinity')) IS TRUE AS widens_in,
       (own_out > coalesce(max(own_out) FILTER (last_seen = last_load) OVER field_day, '-infinity')) IS TRUE
           AS widens_out
FROM activities WINDOW field_day AS (PARTITION BY user_erp_id, punch_date, day_start_type)
QUALIFY last_seen < last_load AND transaction_id <> 0
"""
