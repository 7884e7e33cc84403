"""Schemas and storage layouts for all tables. Schemas are never inferred from files.

All timestamps are local times at `Rules.zone_offset`, stored without a time zone.
"""

from dataclasses import dataclass, replace

TEXT = "string"
LONG = "bigint"
FLOAT = "float"
FLAG = "boolean"
DAY = "date"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class TableSpec:
    """Schema and storage layout of a table.

    Attributes:
        name: Table name, also used as its directory name.
        columns: Ordered mapping of column name to Spark SQL type.
        partition_by: Partition column of the stored table.
        cluster_by: SQL expression to cluster by. Rows with the same value are written together, so later updates
            touch few files.
        id_column: Monotonically increasing id column whose maximum value the table tracks.
        external: Whether another system populates the table. If so, a missing table is an error rather than empty.
    """

    name: str
    columns: dict[str, str]
    partition_by: str | None = None
    cluster_by: str | None = None
    id_column: str | None = None
    external: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


_AUDIT_COLUMNS = dict(created_at=TIME, updated_at=TIME)

# Terminals, the central log and the HR outbox.

DEVICE_LOGS = TableSpec(
    "device_logs",
    dict(
        device_log_id=LONG,
        device_id=LONG,
        user_id=TEXT,
        log_date=TIME,
        c1=TEXT,
        created_date=TIME,
        shard_month=TEXT,
    ),
    partition_by="shard_month",
    external=True,
)
_LOG_COLUMNS = dict(
    shard_month=TEXT,
    frt_log_id=LONG,
    device_id=LONG,
    user_id=TEXT,
    log_date=TIME,
    log_type=TEXT,
    frt_created_date=TIME,
)
PUNCH_LOG = TableSpec(
    "punch_log",
    dict(log_id=LONG, **_LOG_COLUMNS),
    partition_by="shard_month",
    id_column="log_id",
)
PUNCH_LOG_CHANGES = TableSpec(
    "punch_log_changes", dict(**_LOG_COLUMNS, outcome=TEXT, stored_in=TEXT)
)
PUNCH_LOG_UTC = TableSpec(
    "punch_log_utc",
    dict(log_id=LONG, user_id=TEXT, log_date_utc=TIME, created_utc=TIME, utc_day=DAY),
)
PUNCH_FEED = TableSpec(
    "punch_feed",
    dict(
        device_id=LONG,
        user_id=TEXT,
        log_date=TIME,
        log_type=TEXT,
        frt_created_date=TIME,
        frt_log_id=LONG,
    ),
)
PUNCH_HISTORY = TableSpec(
    "punch_history",
    dict(
        user_id=TEXT,
        log_date=TIME,
        origin=TEXT,
        in_shard=FLAG,
        in_sales=FLAG,
        in_crm=FLAG,
    ),
)
HR_OUTBOX = TableSpec(
    "hr_outbox",
    dict(
        id=LONG,
        empid=TEXT,
        punch_date_time=TIME,
        rp_created_date=TIME,
        record_last_updated=TIME,
        is_read=TEXT,
    ),
)
HR_CORRECTIONS = TableSpec(
    "hr_corrections",
    dict(
        id=LONG,
        empid=TEXT,
        punch_date_time=TIME,
        action=TEXT,
        new_empid=TEXT,
        new_punch_date_time=TIME,
        issued_at=TIME,
    ),
)
CURSORS = TableSpec("cursors", dict(config_name=TEXT, param1_int=LONG, updated_at=TIME))

# The field-sales app.

ROSTER_PAYLOADS = TableSpec(
    "roster_payloads", dict(payload_id=LONG, fetched_at=TIME, body=TEXT), external=True
)
ROSTER = TableSpec(
    "roster",
    dict(
        user_name=TEXT,
        user_erp_id=TEXT,
        user_rank=LONG,
        user_designation=TEXT,
        manager_erp_id=TEXT,
        region_erp_id=TEXT,
        is_field_user=FLAG,
        hq=TEXT,
        is_order_booking_allowed=FLAG,
        phone=TEXT,
        email=TEXT,
        imei_no=TEXT,
        date_of_joining=TEXT,
        date_of_leaving=TEXT,
        user_type=TEXT,
        user_status=TEXT,
        is_new_entry=FLAG,
        last_updated_at_as_epoch_time=LONG,
        **_AUDIT_COLUMNS,
    ),
)
ROSTER_HISTORY = TableSpec(
    "roster_history",
    dict(
        user_erp_id=TEXT,
        valid_from=TIME,
        valid_to=TIME,
        user_status=TEXT,
        manager_erp_id=TEXT,
        user_designation=TEXT,
    ),
)

_REQUEST_COLUMNS = dict(
    payload_id=LONG, user_erp_id=TEXT, punch_date=DAY, fetched_at=TIME
)
_ACTIVITY_COLUMNS = dict(
    transaction_id=LONG,
    day_start_type=LONG,
    in_time=TIME,
    out_time=TIME,
    activity_type=TEXT,
    latitude=FLOAT,
    longitude=FLOAT,
)
_ACTIVITIES_TYPE = (
    "array<struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in _ACTIVITY_COLUMNS.items())
    + ">>"
)
_FIELD_DAY_COLUMNS = dict(user_erp_id=TEXT, punch_date=DAY, day_start_type=LONG)
_DAY_PAIR_COLUMNS = dict(employee_id=TEXT, in_time=TIME, out_time=TIME)

TIMELINE_PAYLOADS = TableSpec(
    "timeline_payloads", dict(**_REQUEST_COLUMNS, body=TEXT), external=True
)
TIMELINE_LOADS = TableSpec(
    "timeline_loads",
    dict(
        **_REQUEST_COLUMNS,
        reason=TEXT,
        body=TEXT,
        activities=_ACTIVITIES_TYPE,
        load_no=LONG,
    ),
    partition_by="load_no",
)
TIMELINE_QUARANTINE = TableSpec(
    "timeline_quarantine", dict(**_REQUEST_COLUMNS, reason=TEXT, body=TEXT)
)
TIMELINE_AUDIT = TableSpec(
    "timeline_audit", dict(**TIMELINE_QUARANTINE.columns, is_refetched=FLAG)
)
ACTIVITY_VERSIONS = TableSpec(
    "activity_versions",
    dict(user_erp_id=TEXT, punch_date=DAY, **_ACTIVITY_COLUMNS),
    cluster_by="punch_date",
)
TASKS = TableSpec(
    "tasks",
    dict(**ACTIVITY_VERSIONS.columns, **_AUDIT_COLUMNS),
    cluster_by="punch_date",
)
# `tasks` plus two columns added by jobs: `copies`, the number of rows a compacted row represents, and `load_day`,
# the date of `created_at`, used for file skipping. Both are null on rows from the original input.
STORED_TASKS = replace(TASKS, columns=dict(**TASKS.columns, copies=LONG, load_day=DAY))
TASK_FEED = TableSpec("task_feed", TASKS.columns)
SALES_MAPPING = TableSpec(
    "sales_mapping", dict(sales_id=TEXT, new_e_code=TEXT), external=True
)
SALES_DAYS = TableSpec("sales_days", dict(**_DAY_PAIR_COLUMNS, **_AUDIT_COLUMNS))
FIELD_DAYS = TableSpec(
    "field_days",
    dict(**_FIELD_DAY_COLUMNS, in_time=TIME, out_time=TIME),
    cluster_by="punch_date",
)

# The service CRM.

CRM_RECORDS = TableSpec(
    "crm_records",
    dict(eng_id=TEXT, punch_date=DAY, in_time=TEXT, out_time=TEXT),
    external=True,
)
CRM_MAPPING = TableSpec(
    "crm_mapping", dict(employee_id=TEXT, new_e_code=TEXT), external=True
)
CRM_DAYS = TableSpec("crm_days", dict(**_DAY_PAIR_COLUMNS, **_AUDIT_COLUMNS))
CRM_QUARANTINE = TableSpec(
    "crm_quarantine", dict(**CRM_RECORDS.columns, reason=TEXT, quarantined_at=TIME)
)
CRM_SCREENED = TableSpec(
    "crm_screened",
    dict(**CRM_RECORDS.columns, reason=TEXT, verdict=TEXT),
    partition_by="verdict",
)
CRM_DAY_HISTORY = TableSpec(
    "crm_day_history",
    dict(
        punch_date=DAY,
        eng_id=TEXT,
        employee_id=TEXT,
        is_mapped=FLAG,
        in_time=TIME,
        out_time=TIME,
    ),
    partition_by="punch_date",
    cluster_by="punch_date",
)
CRM_REPAIRS = TableSpec(
    "crm_repairs",
    dict(
        shard_month=TEXT,
        device_log_id=LONG,
        user_id=TEXT,
        old_log_date=TIME,
        new_log_date=TIME,
    ),
)

# Tables maintained by streaming and summary jobs.

CRM_PUNCHES = TableSpec(
    "crm_punches",
    dict(user_id=TEXT, log_date=TIME, punch_day=DAY),
    cluster_by="punch_day",
)
HELD_PUNCHES = replace(CRM_PUNCHES, name="held_punches")
LIVE_SALES_DAYS = TableSpec(
    "live_sales_days",
    dict(
        **_FIELD_DAY_COLUMNS,
        **_DAY_PAIR_COLUMNS,
        first_in=TIME,
        last_out=TIME,
        revision=LONG,
    ),
    cluster_by="punch_date",
)
TERMINAL_LOAD = TableSpec(
    "terminal_load",
    dict(
        device_id=LONG,
        window_day=DAY,
        window_start=TIME,
        punches=LONG,
        ins=LONG,
        outs=LONG,
    ),
    cluster_by="window_day",
)
WORK_SESSIONS = TableSpec(
    "work_sessions",
    dict(empid=TEXT, work_day=DAY, session_start=TIME, session_end=TIME, punches=LONG),
    cluster_by="work_day",
)
PRESENCE = TableSpec(
    "presence",
    dict(
        empid=TEXT,
        direction=TEXT,
        last_punch=TIME,
        device_id=LONG,
        shard_month=TEXT,
        device_log_id=LONG,
    ),
)
EXPORT_WATCH = TableSpec(
    "export_watch",
    dict(log_id=LONG, user_id=TEXT, due_at=TIME, exported_at=TIME, status=TEXT),
    partition_by="status",
    cluster_by="shiftright(log_id, 20)",
)
HEADCOUNT_SKETCHES = TableSpec(
    "headcount_sketches", dict(work_day=DAY, punches=LONG, sketch="binary")
)
SEEN_FILES = TableSpec(
    "seen_files", dict(reader=TEXT, path=TEXT, size=LONG, modified=LONG)
)
RUN_LOG = TableSpec(
    "run_log",
    dict(
        as_of=TIME,
        stage_no="int",
        job=TEXT,
        table_name=TEXT,
        rows_read=LONG,
        rows_skipped=LONG,
        rows_written=LONG,
    ),
)

TABLES = {
    spec.name: spec for spec in list(globals().values()) if isinstance(spec, TableSpec)
}
TABLES |= {TASKS.name: TASKS, "stored_tasks": STORED_TASKS}
