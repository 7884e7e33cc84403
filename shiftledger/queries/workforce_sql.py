"""DuckDB reference SQL for the workforce reports."""

from shiftledger.queries.shared_sql import (
    EMPLOYEE_PUNCHES,
    HAS_VALID_TIMES,
    PARSED_RECORDS,
    PUBLISHED_SHIFTS,
    SALES_CODES,
    UNADJUSTED_SHIFTS,
    build_day_pairs_sql,
    build_employee_day_pairs_sql,
    build_empid_sql,
    build_seconds_between_sql,
)

MAPPED_FIELD_DAYS = f"""
SELECT user_erp_id, punch_date, day_start_type, employee_id, in_time, out_time,
       row_number() OVER (ORDER BY day_start_type, user_erp_id, punch_date) AS report_position
FROM {build_day_pairs_sql()} JOIN {SALES_CODES} ON sales_id = user_erp_id
"""

UNMAPPED_FIELD_DAYS = f"SELECT * FROM {build_day_pairs_sql()} WHERE user_erp_id NOT IN (SELECT sales_id FROM sales_mapping)"

FIRST_IN_LAST_OUT = f"""
SELECT empid, work_day, min(log_date) AS first_in, max(log_date) AS last_out,
       first(device_id ORDER BY log_date, device_id NULLS LAST) AS first_device_id,
       first(device_id ORDER BY log_date DESC, device_id NULLS LAST) AS last_device_id,
       count(DISTINCT log_date) AS punch_times, {build_seconds_between_sql("min(log_date)", "max(log_date)")} AS span_seconds
FROM {EMPLOYEE_PUNCHES} GROUP BY empid, work_day
"""

DEBOUNCED_PUNCHES = """
WITH RECURSIVE taps AS MATERIALIZED (
    SELECT shard_month, device_log_id, user_id, device_id, log_date,
           row_number() OVER (PARTITION BY user_id, device_id ORDER BY log_date, shard_month, device_log_id) AS tap_no
    FROM device_logs WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND log_date IS NOT NULL
),
walk AS (
    SELECT user_id, device_id, tap_no, tap_no AS accepted_no, log_date AS accepted_at FROM taps WHERE tap_no = 1
    UNION ALL
    SELECT t.user_id, t.device_id, t.tap_no,
           if(t.log_date >= accepted_at + INTERVAL 60 SECOND, t.tap_no, accepted_no),
           if(t.log_date >= accepted_at + INTERVAL 60 SECOND, t.log_date, accepted_at)
    FROM walk w JOIN taps t ON t.user_id = w.user_id AND t.device_id = w.device_id AND t.tap_no = w.tap_no + 1
)
SELECT shard_month, device_log_id, user_id, device_id, log_date, dropped_taps
FROM taps JOIN (
    SELECT user_id, device_id, accepted_no AS tap_no, count(*) - 1 AS dropped_taps FROM walk GROUP BY 1, 2, 3
) USING (user_id, device_id, tap_no)
"""

PAIRED_PUNCHES = f"""
WITH punches AS (SELECT DISTINCT empid, log_date, direction FROM {EMPLOYEE_PUNCHES} WHERE direction IS NOT NULL),
pairs AS (
    SELECT empid, log_date AS punch_time, lead(log_date) OVER in_order AS out_time FROM punches
    WINDOW in_order AS (PARTITION BY empid ORDER BY log_date, direction DESC)
    QUALIFY direction = 'in' AND lead(direction) OVER in_order = 'out' AND out_time <= log_date + INTERVAL 16 HOUR
)
SELECT empid, punch_time, 'paired' AS pairing, out_time, {build_seconds_between_sql("punch_time", "out_time")} AS worked_seconds
FROM pairs
UNION ALL
SELECT empid, log_date, if(direction = 'in', 'missing_out', 'missing_in'), NULL, NULL
FROM (
    SELECT * FROM punches
    EXCEPT SELECT empid, punch_time, 'in' FROM pairs
    EXCEPT SELECT empid, out_time, 'out' FROM pairs
)
"""

UNIFIED_TIMESHEET = f"""
SELECT {build_empid_sql("employee")} AS empid, work_day, min(stamp) AS first_in, max(stamp) AS last_out,
       bool_or(source = 'terminal') AS has_terminal, bool_or(source = 'sales') AS has_sales,
       bool_or(source = 'crm') AS has_crm
FROM (
    SELECT user_id AS employee, CAST(log_date AS DATE) AS work_day, log_date AS stamp, 'terminal' AS source
    FROM device_logs WHERE device_id IS NOT NULL
    UNION ALL
    SELECT employee_id, punch_date, unnest([in_time, out_time]), 'sales' FROM {build_employee_day_pairs_sql()}
    UNION ALL
    SELECT employee_id, punch_date, unnest([in_time, out_time]) + INTERVAL 330 MINUTE, 'crm' FROM {PUBLISHED_SHIFTS}
)
WHERE stamp IS NOT NULL AND employee <> '' GROUP BY 1, 2
"""

MONTHLY_MUSTER = f"""
WITH days AS (SELECT empid, work_day, count(DISTINCT log_date) AS times FROM {EMPLOYEE_PUNCHES} GROUP BY ALL),
calendar AS (
    SELECT empid, month_start, month_start + CAST(unnest(range(day(last_day(month_start)))) AS INTEGER) AS work_day
    FROM (SELECT DISTINCT empid, CAST(date_trunc('month', work_day) AS DATE) AS month_start FROM days)
)
SELECT empid, month_start,
       string_agg(CASE WHEN times > 1 THEN 'P' WHEN times = 1 THEN 'S' ELSE '-' END, '' ORDER BY work_day) AS marks,
       count(*) FILTER (times > 1) AS present_days, count(*) FILTER (times = 1) AS single_punch_days
FROM calendar LEFT JOIN days USING (empid, work_day) GROUP BY empid, month_start
"""

ABSENCE_STREAKS = f"""
WITH present AS (SELECT DISTINCT empid, work_day, true AS is_present FROM {EMPLOYEE_PUNCHES}),
calendar AS (
    SELECT empid, CAST(unnest(generate_series(DATE '2024-01-29', DATE '2024-03-14', INTERVAL 1 DAY)) AS DATE)
        AS work_day
    FROM (SELECT DISTINCT empid FROM present)
)
SELECT empid, min(work_day) AS first_day, max(work_day) AS last_day, count(*) AS absent_days,
       max(work_day) = DATE '2024-03-14' AS is_ongoing
FROM (
    SELECT *, count(is_present) OVER (PARTITION BY empid ORDER BY work_day) AS present_so_far
    FROM calendar LEFT JOIN present USING (empid, work_day) WHERE isodow(work_day) < 7
)
WHERE is_present IS NULL AND present_so_far > 0 GROUP BY empid, present_so_far HAVING count(*) >= 3
"""

LATE_ARRIVALS = f"""
SELECT empid, work_day, arrival_minute, CAST(median(arrival_minute) OVER earlier AS DOUBLE) AS usual_minute
FROM (
    SELECT empid, work_day, CAST(min(hour(log_date) * 60 + minute(log_date)) AS INTEGER) AS arrival_minute
    FROM {EMPLOYEE_PUNCHES} WHERE direction = 'in' GROUP BY ALL
)
WINDOW earlier AS (PARTITION BY empid ORDER BY work_day ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 5 AND arrival_minute > usual_minute + 30
"""

HOURLY_OCCUPANCY = f"""
WITH recent AS (
    SELECT empid, device_id, log_date, direction,
           date_trunc('hour', log_date) + to_hours(unnest(range(17))) AS at_hour
    FROM {EMPLOYEE_PUNCHES} WHERE direction IS NOT NULL AND device_id IS NOT NULL
),
latest AS (
    SELECT * FROM recent WHERE log_date <= at_hour AND at_hour < log_date + INTERVAL 16 HOUR
    QUALIFY row_number() OVER (PARTITION BY empid, at_hour ORDER BY log_date DESC, direction, device_id) = 1
)
SELECT at_hour, device_id, count(*) AS on_site FROM latest WHERE direction = 'in' GROUP BY ALL
"""

BUDDY_PAIRS = f"""
WITH punches AS (
    SELECT DISTINCT empid, device_id, log_date, work_day, date_trunc('minute', log_date) AS minute_start
    FROM {EMPLOYEE_PUNCHES} WHERE device_id IS NOT NULL
),
days AS (SELECT empid, count(DISTINCT work_day) AS punch_days FROM punches GROUP BY empid),
pairs AS (
    SELECT least(a.empid, b.empid) AS empid_a, greatest(a.empid, b.empid) AS empid_b,
           count(DISTINCT a.work_day) AS shared_days
    FROM (SELECT *, unnest([minute_start, minute_start + INTERVAL 1 MINUTE]) AS near_minute FROM punches) a
    JOIN punches b ON b.device_id = a.device_id AND b.minute_start = a.near_minute
    WHERE a.empid <> b.empid AND b.log_date BETWEEN a.log_date AND a.log_date + INTERVAL 10 SECOND
    GROUP BY 1, 2
)
SELECT pairs.*, a.punch_days AS days_a, b.punch_days AS days_b
FROM pairs JOIN days a ON a.empid = empid_a JOIN days b ON b.empid = empid_b
WHERE shared_days >= 5 AND 2 * shared_days >= greatest(a.punch_days, b.punch_days)
"""

WEEKLY_HOURS = f"""
WITH shifts AS (
    SELECT DISTINCT eng_id, started, ended FROM {PARSED_RECORDS}
    WHERE eng_id IS NOT NULL AND {HAS_VALID_TIMES} AND ended > started AND ended <= started + INTERVAL 24 HOUR
),
pieces AS (
    SELECT eng_id, cut AS piece_start, lead(cut) OVER (PARTITION BY eng_id ORDER BY cut) AS piece_end
    FROM (
        SELECT DISTINCT eng_id, unnest([started, ended, CAST(date_trunc('week', ended) AS TIMESTAMP)]) AS cut
        FROM shifts
    )
)
SELECT eng_id, CAST(date_trunc('week', piece_start) AS DATE) AS week_start,
       CAST(sum(epoch_us(piece_end) - epoch_us(piece_start)) // 1000000 AS BIGINT) AS worked_seconds,
       greatest(worked_seconds - 48 * 3600, 0) AS overtime_seconds
FROM pieces p
WHERE EXISTS (SELECT 1 FROM shifts s WHERE s.eng_id = p.eng_id AND started <= piece_start AND piece_end <= ended)
GROUP BY 1, 2
"""

TERMINAL_USE_DURING_SHIFTS = f"""
SELECT eng_id, employee_id, in_time, out_time, count(*) AS terminal_punches, min(log_date) AS first_punch
FROM {UNADJUSTED_SHIFTS} JOIN device_logs ON {build_empid_sql("user_id")} = employee_id
WHERE device_id IS NOT NULL AND log_date > in_time AND log_date < out_time
GROUP BY ALL
"""

VISIT_SUMMARY = f"""
SELECT user_erp_id, punch_date, count(*) AS visits, count(length) AS timed_visits,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS visit_seconds, max(length) AS longest_seconds
FROM (
    SELECT *, CASE WHEN out_time >= in_time THEN {build_seconds_between_sql("in_time", "out_time")} END AS length
    FROM tasks WHERE transaction_id <> 0 AND NOT regexp_matches(lower(activity_type), '^day (start|end)')
    QUALIFY row_number() OVER (
        PARTITION BY user_erp_id, punch_date, transaction_id
        ORDER BY created_at DESC, out_time DESC NULLS LAST, in_time DESC NULLS LAST
    ) = 1
)
GROUP BY user_erp_id, punch_date
"""

_POSITIONS = """(
    SELECT user_erp_id, punch_date, in_time, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
    FROM tasks WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
)"""

ROUTE_DISTANCES = f"""
WITH legs AS (
    SELECT user_erp_id, punch_date, (epoch_us(in_time) - epoch_us(lag(in_time) OVER route)) / 3.6e9 AS leg_hours,
           pow(sin(radians(lat - lag(lat) OVER route) / 2), 2)
           + cos(radians(lat)) * cos(radians(lag(lat) OVER route))
           * pow(sin(radians(lon - lag(lon) OVER route) / 2), 2) AS haversine
    FROM (SELECT DISTINCT * FROM {_POSITIONS} WHERE in_time IS NOT NULL)
    WINDOW route AS (PARTITION BY user_erp_id, punch_date ORDER BY in_time, lat, lon)
)
SELECT user_erp_id, punch_date, count(*) AS stops, sum(km) AS distance_km,
       count(*) FILTER (km > 1 AND km > 150 * leg_hours) AS impossible_legs
FROM (SELECT *, 2 * 6371 * asin(sqrt(least(coalesce(haversine, 0), 1))) AS km FROM legs)
GROUP BY user_erp_id, punch_date
"""

VISIT_AREAS = f"""
WITH RECURSIVE busy AS (
    SELECT CAST(floor(lat * 100) AS INTEGER) AS cell_y, CAST(floor(lon * 100) AS INTEGER) AS cell_x,
           count(DISTINCT (user_erp_id, punch_date)) AS user_days
    FROM {_POSITIONS} GROUP BY 1, 2 HAVING user_days >= 3
),
touching AS MATERIALIZED (
    SELECT [a.cell_y, a.cell_x] AS cell, [b.cell_y, b.cell_x] AS neighbour
    FROM busy a JOIN busy b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
),
reach AS (
    SELECT cell_y, cell_x, user_days, [cell_y, cell_x] AS other FROM busy
    UNION
    SELECT cell_y, cell_x, user_days, neighbour FROM reach JOIN touching ON cell = other
)
SELECT cell_y, cell_x, user_days, min(other)[1] AS area_y, min(other)[2] AS area_x, count(*) AS area_cells
FROM reach GROUP BY cell_y, cell_x, user_days
"""

FIELD_COVERAGE = """
WITH users AS (
    SELECT region_erp_id, hq,
           (SELECT count(DISTINCT punch_date) FROM tasks t WHERE t.user_erp_id = r.user_erp_id) AS own_days
    FROM roster r WHERE is_field_user
    QUALIFY row_number() OVER (
        PARTITION BY user_erp_id ORDER BY last_updated_at_as_epoch_time DESC, region_erp_id, hq
    ) = 1
)
SELECT grain, region_erp_id, hq, count(*) AS field_users, count(*) FILTER (own_days > 0) AS working_users,
       CAST(sum(own_days) AS BIGINT) AS work_days
FROM (
    SELECT 'hq' AS grain, * FROM users
    UNION ALL SELECT 'region', region_erp_id, '*', own_days FROM users
    UNION ALL SELECT 'all', '*', '*', own_days FROM users
)
GROUP BY ALL
"""

# Guard against cycles: each traversal stops before revisiting a user.
_HIERARCHY_CTES = """users AS (
    SELECT user_erp_id,
           CASE WHEN manager_erp_id NOT IN ('', user_erp_id) AND manager_erp_id IN (SELECT user_erp_id FROM roster)
                THEN manager_erp_id END AS manager
    FROM roster
    QUALIFY row_number() OVER (PARTITION BY user_erp_id ORDER BY last_updated_at_as_epoch_time DESC, manager_erp_id) = 1
),
walks AS (
    SELECT user_erp_id, [user_erp_id] AS visited, manager AS next_up FROM users
    UNION ALL
    SELECT w.user_erp_id, list_append(visited, next_up), u.manager
    FROM walks w JOIN users u ON u.user_erp_id = next_up WHERE NOT list_contains(visited, next_up)
)"""

REPORTING_CHAINS = f"""
WITH RECURSIVE {_HIERARCHY_CTES}
SELECT user_erp_id,
       CASE WHEN next_up IS NULL THEN 'rooted' WHEN next_up = user_erp_id THEN 'in_cycle' ELSE 'below_cycle' END
           AS standing,
       if(next_up IS NULL, visited[-1], NULL) AS top_erp_id,
       if(next_up IS NULL, CAST(len(visited) - 1 AS INTEGER), NULL) AS steps_to_top,
       if(next_up IS NULL, visited, NULL) AS chain
FROM walks QUALIFY row_number() OVER (PARTITION BY user_erp_id ORDER BY len(visited) DESC) = 1
"""

TEAM_ACTIVITY = f"""
WITH RECURSIVE {_HIERARCHY_CTES},
days AS (
    SELECT user_erp_id, count(DISTINCT punch_date) AS own_days FROM users LEFT JOIN tasks USING (user_erp_id) GROUP BY 1
),
teams AS (
    SELECT visited[-1] AS user_erp_id, count(*) FILTER (len(visited) = 2) AS direct_reports, count(*) AS team_size,
           CAST(sum(own_days) AS BIGINT) AS team_days
    FROM walks JOIN days USING (user_erp_id) GROUP BY 1
)
SELECT user_erp_id, direct_reports, team_size, own_days, team_days FROM teams JOIN days USING (user_erp_id)
"""

MONTHLY_HOURS = f"""
WITH single_taps AS MATERIALIZED (
    SELECT * FROM device_logs SEMI JOIN ({DEBOUNCED_PUNCHES}) USING (shard_month, device_log_id)
    UNION ALL SELECT * FROM device_logs WHERE device_id IS NULL
),
shifts AS (
    SELECT *, CAST(punch_time AS DATE) AS work_day,
           list_sum([
               greatest(epoch_us(least(out_time, dusk + INTERVAL 8 HOUR)) - epoch_us(greatest(punch_time, dusk)), 0)
               FOR dusk IN [work_day - INTERVAL 2 HOUR, work_day + INTERVAL 22 HOUR]
           ]) // 1000000 AS at_night
    FROM (WITH device_logs AS (SELECT * FROM single_taps) SELECT * FROM ({PAIRED_PUNCHES}))
),
days AS (
    SELECT empid, work_day, sum(worked_seconds) AS worked, sum(at_night) FILTER (pairing = 'paired') AS at_night,
           count(*) FILTER (pairing <> 'paired') AS unpaired
    FROM shifts GROUP BY empid, work_day
)
SELECT empid, CAST(date_trunc('month', work_day) AS DATE) AS month_start, count(worked) AS worked_days,
       CAST(coalesce(sum(worked), 0) AS BIGINT) AS worked_seconds,
       CAST(coalesce(sum(worked - 32400) FILTER (worked > 32400), 0) AS BIGINT) AS overtime_seconds,
       CAST(coalesce(sum(at_night), 0) AS BIGINT) AS night_seconds, CAST(sum(unpaired) AS BIGINT) AS unpaired_punches
FROM days GROUP BY empid, month_start
"""

IMPLAUSIBLE_DAYS = f"""
SELECT DISTINCT *,
       CASE WHEN in_time IS NULL AND out_time IS NULL THEN 'no_time'
            WHEN in_time IS NULL OR out_time IS NULL OR in_time = out_time THEN 'single_time'
            WHEN out_time < in_time THEN 'inverted'
            WHEN out_time > in_time + INTERVAL 16 HOUR THEN 'too_long'
            WHEN CAST(in_time AS DATE) <> punch_date THEN 'other_day' END AS problem
FROM (
    SELECT 'sales' AS app, user_erp_id AS login, employee_id, punch_date, in_time, out_time FROM {build_employee_day_pairs_sql()}
    UNION ALL
    SELECT 'crm', eng_id, employee_id, punch_date, in_time + INTERVAL 330 MINUTE, out_time + INTERVAL 330 MINUTE
    FROM {PUBLISHED_SHIFTS}
)
WHERE problem IS NOT NULL
"""
