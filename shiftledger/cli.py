"""Command-line interface. Each command's options are generated from the signature of its target function."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from shiftledger.models import (
    direction,
    shift_length,
    shift_patterns,
    terminal_load,
    unusual_days,
)
from shiftledger.operators.debounce import debounce
from shiftledger.operators.timelines import activity_times
from shiftledger.plans import (
    crm,
    cycles,
    export,
    publish,
    replicate,
    sales,
    transfer,
    upkeep,
)
from shiftledger.plans.report import log_run
from shiftledger.reports import (
    buddies,
    exports,
    fetches,
    field,
    health,
    mappings,
    organisation,
    payroll,
    replication,
    service,
    terminals,
    timesheets,
)
from shiftledger.rules import Rules
from shiftledger.schemas import TABLES, TableSpec
from shiftledger.session import build_session
from shiftledger.sources.jdbc import Database
from shiftledger.sources.links import Link
from shiftledger.sources.staging import staging_scope
from shiftledger.sources.warehouse import Warehouse
from shiftledger.streaming import apps, boards
from shiftledger.streaming import exports as export_streams
from shiftledger.streaming.feed import Feed

BATCH_JOBS = (
    cycles.run_daily_cycle,
    cycles.terminal_to_hr,
    cycles.field_sales_to_punches,
    replicate.sync_device_logs,
    replicate.drain_shards,
    replicate.resync_punch_log,
    replicate.publish_utc_log,
    export.export_to_hr,
    export.export_missing,
    export.issue_corrections,
    sales.refresh_roster,
    sales.ingest_timelines,
    sales.publish_sales_days,
    sales.merge_field_days,
    sales.compact_tasks,
    sales.audit_timelines,
    sales.rebuild_roster_history,
    crm.publish_crm_days,
    crm.backfill_crm_days,
    crm.screen_crm_records,
    crm.repair_crm_shift,
    publish.backfill_punches,
    upkeep.summarize_headcount,
    upkeep.compact_files,
    transfer.load_month_shards,
    transfer.import_table,
    transfer.deliver_table,
    transfer.deliver_copy,
)
STREAMING_JOBS = (
    export_streams.relay_terminals_to_hr,
    export_streams.sync_devices,
    export_streams.export_logged_punches,
    export_streams.watch_exports,
    apps.collect_activity_versions,
    apps.track_sales_days,
    apps.collect_crm_punches,
    boards.count_terminal_load,
    boards.track_presence,
    boards.track_work_sessions,
)
REPORTS = (
    timesheets.first_in_last_out,
    timesheets.paired_punches,
    timesheets.unified_timesheet,
    timesheets.monthly_muster,
    timesheets.absence_streaks,
    timesheets.late_arrivals,
    timesheets.hourly_occupancy,
    timesheets.headcount,
    boards.presence_board,
    payroll.monthly_hours,
    payroll.implausible_days,
    debounce,
    buddies.buddy_pairs,
    health.table_freshness,
    health.table_integrity,
    replication.high_water_marks,
    replication.log_discrepancies,
    replication.gap_ranges,
    replication.duplicate_punches,
    exports.outbox_discrepancies,
    exports.delivery_funnel,
    exports.export_latency,
    exports.unread_backlog,
    exports.id_collisions,
    terminals.upload_health,
    terminals.clock_repairs,
    terminals.outages,
    terminals.upload_lag_quantiles,
    terminals.heavy_badges,
    mappings.mapping_conflicts,
    mappings.unmapped_logins,
    mappings.identity_clusters,
    fetches.fetch_audit,
    fetches.roster_changes,
    fetches.activity_while_inactive,
    fetches.timeline_coverage,
    fetches.missed_fetches,
    fetches.misdirected_timelines,
    activity_times,
    field.mapped_days,
    field.unmapped_days,
    field.superseded_punches,
    field.refetch_yield,
    field.activity_revisions,
    field.withdrawn_activities,
    field.visit_summary,
    field.route_distance,
    field.visit_areas,
    organisation.field_coverage,
    organisation.reporting_chains,
    organisation.team_activity,
    service.publishing_counts,
    service.weekly_hours,
    service.terminal_use_during_shifts,
    shift_length.impute_shift_lengths,
    direction.infer_directions,
    terminal_load.forecast_load,
    shift_patterns.shift_patterns,
    unusual_days.unusual_days,
)


def _table(name: str) -> TableSpec:
    if name not in TABLES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(TABLES)}")
    return TABLES[name]


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _database(path: str) -> Database:
    """Load connection settings from a JSON file, which keeps passwords off the command line."""
    return Database(**json.loads(Path(path).read_text()))


def _links(path: str) -> dict[str, Link]:
    configs = json.loads(Path(path).read_text())
    return {
        name: Link(Database(**config.pop("database")), **config)
        for name, config in configs.items()
    }


# Maps each supported parameter type to its argparse converter and metavar.
_OPTION_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    timedelta: (_seconds, "SECONDS"),
    TableSpec: (_table, "TABLE"),
    Database: (_database, "JSON_FILE"),
}


def _add_options(parser: argparse.ArgumentParser, target: Callable, title: str) -> None:
    """Add an option for each `target` parameter of a supported type. Omitted options use the parameter's default."""
    group = parser.add_argument_group(title, argument_default=argparse.SUPPRESS)
    for name, parameter in inspect.signature(target).parameters.items():
        flag = "--" + name.replace("_", "-")
        param_type = parameter.annotation
        is_list = get_origin(param_type) in (Sequence, tuple)
        if is_list or get_origin(param_type) is UnionType:
            param_type = get_args(param_type)[0]
        default = "now" if name == "as_of" else parameter.default
        help_text = None if default is parameter.empty else f"default: {default}"
        if param_type is bool:
            group.add_argument(
                flag, action=argparse.BooleanOptionalAction, help=help_text
            )
        elif param_type in _OPTION_TYPES:
            parse, metavar = _OPTION_TYPES[param_type]
            nargs = "+" if is_list else None
            group.add_argument(
                flag,
                type=parse,
                metavar=metavar,
                nargs=nargs,
                required=help_text is None,
                help=help_text,
            )


def _call_with_matching_args(target: Callable, values: Mapping[str, Any]) -> Any:
    return target(
        **{
            name: values[name]
            for name in inspect.signature(target).parameters
            if name in values
        }
    )


def _run_job(job: Callable, warehouse: Warehouse, values: dict[str, Any]) -> None:
    result = _call_with_matching_args(job, values)
    reports = result if isinstance(result, list) else [result]
    for report in reports:
        print(json.dumps(report.summary(), default=str))
    log_run(warehouse, reports, values["as_of"])


def _run_stream(stream: Callable, warehouse: Warehouse, values: dict[str, Any]) -> None:
    _call_with_matching_args(
        stream, {**values, "feed": _call_with_matching_args(Feed, values)}
    ).awaitTermination()


def _run_report(report: Callable, warehouse: Warehouse, values: dict[str, Any]) -> None:
    parameters = inspect.signature(report).parameters.values()
    tables = {
        param.name: warehouse.read(TABLES[param.name])
        for param in parameters
        if param.annotation is DataFrame
    }
    report_df = _call_with_matching_args(report, {**values, **tables})
    if values["output"]:
        report_df.write.parquet(values["output"])
    else:
        report_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shiftledger", description=sys.modules[__package__].__doc__
    )
    groups = parser.add_subparsers(required=True)
    for group, help_text, targets, runner in (
        ("run", "run a batch job", BATCH_JOBS, _run_job),
        ("stream", "start a stream", STREAMING_JOBS, _run_stream),
        ("report", "compute a report", REPORTS, _run_report),
    ):
        commands = groups.add_parser(group, help=help_text).add_subparsers(
            required=True, metavar="NAME"
        )
        for target in targets:
            docstring = inspect.getdoc(target)
            command = commands.add_parser(
                target.__name__, help=docstring.splitlines()[0], description=docstring
            )
            command.set_defaults(target=target, runner=runner)
            command.add_argument(
                "--warehouse", required=True, help="the folder of stored tables"
            )
            command.add_argument(
                "--inputs", help="a folder of <table>.parquet data that is only read"
            )
            command.add_argument(
                "--links",
                type=_links,
                default={},
                help="a JSON file of tables kept in databases",
            )
            if group == "report":
                command.add_argument(
                    "--output",
                    help="a new folder for the whole result; default: show a few rows",
                )
            if group == "stream":
                _add_options(command, Feed, "feed")
            _add_options(command, target, "parameters")
            _add_options(command, Rules, "rules")
    return parser


@staging_scope()
def main(arguments: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(arguments))
    rules = _call_with_matching_args(Rules, args)
    warehouse = Warehouse(
        build_session(),
        args["warehouse"],
        args["inputs"],
        links=args["links"],
        rules=rules,
    )
    args["runner"](
        args["target"],
        warehouse,
        {"as_of": rules.now(), **args, "warehouse": warehouse, "rules": rules},
    )
