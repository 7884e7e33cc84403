"""DuckDB SQL fragments for business rules shared across queries."""

from shiftledger.queries import sample

AS_OF = f"TIMESTAMP '{sample.AS_OF}'"
OPEN_SHARD = f"strftime({AS_OF}, '%Y-%m')"
CURSOR = (
    "(SELECT coalesce(max(param1_int), 0) FROM cursors WHERE config_name = 'FRT_TO_PS')"
)
MONTH_HIGH_WATER_MARK = f"(SELECT coalesce(max(frt_log_id), 0) FROM punch_log WHERE log_date > date_trunc('month', {AS_OF}))"
IS_ELIGIBLE = "left(user_id, 1) IN ('5', '6', '7')"
LOG_COLUMNS = (
    "shard_month, frt_log_id, device_id, user_id, log_date, log_type, frt_created_date"
)

SOURCE_ROWS = """(
    SELECT shard_month, device_log_id AS frt_log_id, device_id, user_id, log_date, c1 AS log_type,
           created_date AS frt_created_date
    FROM device_logs
)"""


def build_empid_sql(badge: str) -> str:
    return f"CASE WHEN regexp_matches({badge}, '^[0-9]') THEN left({badge}, 5) ELSE {badge} END"


def build_seconds_between_sql(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 1e6) AS BIGINT)"


EMPLOYEE_PUNCHES = f"""(
    SELECT *, {build_empid_sql("user_id")} AS empid, CAST(log_date AS DATE) AS work_day,
           CASE WHEN lower(trim(c1, ' ')) IN ('in', 'out') THEN lower(trim(c1, ' ')) END AS direction
    FROM device_logs WHERE log_date IS NOT NULL AND user_id <> ''
)"""

# Field sales.

IN_CANDIDATE = """CASE WHEN activity_type = 'Day End (Normal)' THEN out_time
    WHEN in_time > punch_date THEN in_time WHEN out_time > punch_date THEN out_time END"""
OUT_CANDIDATE = """CASE WHEN activity_type = 'Day Start' THEN in_time
    WHEN out_time > punch_date THEN out_time WHEN in_time > punch_date THEN in_time END"""
SALES_CODES = "(SELECT sales_id, min(new_e_code) AS employee_id FROM sales_mapping GROUP BY sales_id)"


def build_day_pairs_sql(tasks_sql: str = "tasks") -> str:
    return f"""(
        SELECT user_erp_id, punch_date, day_start_type,
               min({IN_CANDIDATE}) AS in_time, max({OUT_CANDIDATE}) AS out_time
        FROM {tasks_sql} GROUP BY user_erp_id, punch_date, day_start_type
    )"""


def build_employee_day_pairs_sql(tasks_sql: str = "tasks") -> str:
    return f"""(
        SELECT p.*, employee_id FROM {build_day_pairs_sql(tasks_sql)} p JOIN {SALES_CODES} ON sales_id = user_erp_id
        UNION ALL
        SELECT *, user_erp_id FROM {build_day_pairs_sql(tasks_sql)} WHERE user_erp_id NOT IN (SELECT sales_id FROM sales_mapping)
    )"""


def build_unpivot_punches_sql(pairs_sql: str, condition: str = "true") -> str:
    return f"""(
        SELECT * FROM (
            SELECT employee_id AS user_id, unnest([in_time, out_time]) AS log_date FROM {pairs_sql} WHERE {condition}
        ) WHERE user_id IS NOT NULL AND log_date IS NOT NULL
    )"""


def build_new_punches_sql(punches_sql: str) -> str:
    return f"""(
        SELECT * FROM {punches_sql} EXCEPT SELECT user_id, log_date FROM device_logs WHERE shard_month = {OPEN_SHARD}
    )"""


# Timestamp parsing.


def build_parse_time_sql(time_expr: str, separator: str) -> str:
    pattern = rf"\d{{4}}-\d\d-\d\d{separator}([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return f"""CASE WHEN regexp_full_match({time_expr}, '{pattern}') AND left({time_expr}, 4) <> '0000'
        THEN TRY_CAST(left({time_expr}, 26) AS TIMESTAMP) END"""


PARSED_RECORDS = f"""(
    SELECT *, {build_parse_time_sql("in_time", " ")} AS started, {build_parse_time_sql("out_time", " ")} AS ended FROM crm_records
)"""
HAS_VALID_TIMES = "year(started) > 1 AND year(ended) > 1"
RESOLVED_RECORDS = f"""(
    SELECT r.*, new_e_code AS employee_id, true AS is_mapped
    FROM {PARSED_RECORDS} r JOIN crm_mapping m ON m.employee_id = eng_id
    UNION ALL
    SELECT *, eng_id, false FROM {PARSED_RECORDS} WHERE eng_id NOT IN (SELECT employee_id FROM crm_mapping)
)"""
PUBLISHED_SHIFTS = f"""(
    SELECT punch_date, eng_id, employee_id, is_mapped,
           started - INTERVAL 330 MINUTE AS in_time, ended - INTERVAL 330 MINUTE AS out_time
    FROM {RESOLVED_RECORDS} WHERE punch_date IS NOT NULL AND {HAS_VALID_TIMES}
)"""
# Unlike PUBLISHED_SHIFTS, this keeps unmapped logins even when the mapping contains a null key.
UNADJUSTED_SHIFTS = f"""(
    SELECT DISTINCT eng_id, if(m.employee_id IS NULL, eng_id, new_e_code) AS employee_id,
           started AS in_time, ended AS out_time
    FROM {PARSED_RECORDS} LEFT JOIN crm_mapping m ON m.employee_id = eng_id
    WHERE eng_id IS NOT NULL AND {HAS_VALID_TIMES}
)"""

# Sales app JSON payloads.

_TEXT = "'VARCHAR'"
_INTEGER = "'BIGINT', 'UBIGINT'"
_NUMBER = "'BIGINT', 'UBIGINT', 'DOUBLE'"
_FLAG = "'BOOLEAN'"
_DOCUMENT = "CASE WHEN json_valid(body) THEN CAST(body AS JSON) END"


def _build_type_check_sql(json_expr: str, json_types: str, keys: str) -> str:
    return " AND ".join(
        f"coalesce(json_type({json_expr}, '$.{key}'), 'NULL') IN ('NULL', {json_types})"
        for key in keys.split()
    )


def _build_object_array_check_sql(array_expr: str, condition: str) -> str:
    return f"len(list_filter({array_expr}, lambda e: NOT coalesce(json_type(e) = 'OBJECT' AND {condition}, false))) = 0"


_ENTRY_HAS_VALID_TYPES = " AND ".join(
    (
        _build_type_check_sql(
            "e",
            _TEXT,
            "UserName UserErpId UserDesignation ManagerErpId RegionErpId HQ Phone Email ImeiNo",
        ),
        _build_type_check_sql(
            "e", _TEXT, "DateOfJoining DateOfLeaving UserType UserStatus"
        ),
        _build_type_check_sql("e", _INTEGER, "UserRank LastUpdatedAtAsEpochTime"),
        _build_type_check_sql(
            "e", _FLAG, "IsFieldUser IsOrderBookingAllowed IsNewEntry"
        ),
    )
)
PAGES = f"""(
    SELECT payload_id, fetched_at, json_extract(document, '$[*]') AS entries,
           coalesce(json_type(document) = 'ARRAY' AND {_build_object_array_check_sql("entries", _ENTRY_HAS_VALID_TYPES)}, false) AS is_sound
    FROM (SELECT *, {_DOCUMENT} AS document FROM roster_payloads)
)"""
ENTRIES = f"""(
    SELECT payload_id, fetched_at, CAST(entry_no AS INTEGER) AS entry_no,
           coalesce(e ->> 'UserName', '') AS user_name,
           coalesce(e ->> 'UserErpId', '') AS user_erp_id,
           coalesce(CAST(e ->> 'UserRank' AS BIGINT), 0) AS user_rank,
           coalesce(e ->> 'UserDesignation', '') AS user_designation,
           coalesce(e ->> 'ManagerErpId', '') AS manager_erp_id,
           coalesce(e ->> 'RegionErpId', '') AS region_erp_id,
           coalesce(CAST(e ->> 'IsFieldUser' AS BOOLEAN), false) AS is_field_user,
           coalesce(e ->> 'HQ', '') AS hq,
           coalesce(CAST(e ->> 'IsOrderBookingAllowed' AS BOOLEAN), false) AS is_order_booking_allowed,
           coalesce(e ->> 'Phone', '') AS phone,
           coalesce(e ->> 'Email', '') AS email,
           coalesce(e ->> 'ImeiNo', '') AS imei_no,
           coalesce(e ->> 'DateOfJoining', '') AS date_of_joining,
           coalesce(e ->> 'DateOfLeaving', '') AS date_of_leaving,
           coalesce(e ->> 'UserType', '') AS user_type,
           coalesce(e ->> 'UserStatus', '') AS user_status,
           coalesce(CAST(e ->> 'IsNewEntry' AS BOOLEAN), false) AS is_new_entry,
           coalesce(CAST(e ->> 'LastUpdatedAtAsEpochTime' AS BIGINT), 0) AS last_updated_at_as_epoch_time
    FROM (
        SELECT payload_id, fetched_at, unnest(entries) AS e, generate_subscripts(entries, 1) AS entry_no
        FROM {PAGES} WHERE is_sound
    )
)"""
IS_ACTIVE = "user_erp_id <> '' AND user_status = 'Active'"
VALID_FETCHES = (
    f"(SELECT fetched_at FROM {PAGES} GROUP BY fetched_at HAVING bool_and(is_sound))"
)
LATEST_ENTRIES = f"(SELECT * FROM {ENTRIES} WHERE fetched_at = (SELECT max(fetched_at) FROM {VALID_FETCHES}))"

_ACTIVITY_HAS_VALID_TYPES = " AND ".join(
    (
        _build_type_check_sql("e", _INTEGER, "TransactionId DayStartType"),
        _build_type_check_sql("e", _NUMBER, "Latitude Longitude"),
        _build_type_check_sql("e", _TEXT, "ActivityType InTime OutTime"),
    )
)


def build_time_status_sql(time_expr: str) -> str:
    return f"""CASE WHEN {time_expr} IS NULL OR contains({time_expr}, '0001-01-01T00:00:00') THEN 'missing'
        WHEN {build_parse_time_sql(time_expr, "T")} IS NULL THEN 'invalid' ELSE 'valid' END"""


def build_activity_time_sql(time_expr: str) -> str:
    return f"CASE WHEN NOT contains({time_expr}, '0001-01-01T00:00:00') THEN {build_parse_time_sql(time_expr, 'T')} END"


_IN_TEXT = "(e ->> 'InTime')"
_OUT_TEXT = "(e ->> 'OutTime')"
_TIMES_ARE_PARSEABLE = f"{build_time_status_sql(_IN_TEXT)} <> 'invalid' AND {build_time_status_sql(_OUT_TEXT)} <> 'invalid'"
TIMELINES = f"""(
    SELECT payload_id, user_erp_id, punch_date, fetched_at, document,
           json_extract(document, '$.UserTimelineDay[*]') AS activities,
           CASE WHEN coalesce(body, '') = '' THEN 'empty'
                WHEN NOT coalesce(
                    json_type(document) = 'OBJECT'
                    AND {_build_type_check_sql("document", _TEXT, "EmployeeName ErpId Date Designation EmailId ContactNo")}
                    AND {_build_type_check_sql("document", _TEXT, "ManagerName")}
                    AND {_build_type_check_sql("document", "'ARRAY'", "UserTimelineDay")}
                    AND {_build_object_array_check_sql("activities", _ACTIVITY_HAS_VALID_TYPES)}, false) THEN 'malformed'
                WHEN NOT {_build_object_array_check_sql("activities", _TIMES_ARE_PARSEABLE)} THEN 'bad_time' END AS reason
    FROM (SELECT *, {_DOCUMENT} AS document FROM timeline_payloads)
)"""
LANDED_ACTIVITIES = f"""(
    SELECT user_erp_id, punch_date,
           coalesce(CAST(e ->> 'TransactionId' AS BIGINT), 0) AS transaction_id,
           coalesce(CAST(e ->> 'DayStartType' AS BIGINT), 0) AS day_start_type,
           {build_activity_time_sql(_IN_TEXT)} AS in_time, {build_activity_time_sql(_OUT_TEXT)} AS out_time,
           coalesce(e ->> 'ActivityType', '') AS activity_type,
           CAST(coalesce(e ->> 'Latitude', '0') AS FLOAT) AS latitude,
           CAST(coalesce(e ->> 'Longitude', '0') AS FLOAT) AS longitude,
           fetched_at AS created_at, fetched_at AS updated_at
    FROM (SELECT user_erp_id, punch_date, fetched_at, unnest(activities) AS e FROM {TIMELINES} WHERE reason IS NULL)
)"""
