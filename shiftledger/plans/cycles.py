"""Pipelines that run several jobs in dependency order.

Each stage reads the output of earlier stages. A failed stage aborts the cycle and leaves the export cursor
unchanged, since the cursor is written last. Rerunning with the same `as_of` writes no duplicate rows.
"""

from datetime import datetime

from shiftledger.plans.crm import publish_crm_days
from shiftledger.plans.export import export_to_hr
from shiftledger.plans.replicate import drain_shards
from shiftledger.plans.report import JobReport
from shiftledger.plans.sales import ingest_timelines, publish_sales_days, refresh_roster
from shiftledger.sources.warehouse import Warehouse


def terminal_to_hr(warehouse: Warehouse, as_of: datetime) -> list[JobReport]:
    """Catch up after an outage: replicate every shard's backlog to the punch log, then export to HR."""
    return [drain_shards(warehouse), export_to_hr(warehouse, as_of)]


def field_sales_to_punches(
    warehouse: Warehouse, as_of: datetime, lookback_days: int = 1
) -> list[JobReport]:
    """Process the sales app's raw payloads into daily rows and punches in the current shard."""
    return [
        refresh_roster(warehouse, as_of),
        ingest_timelines(warehouse),
        publish_sales_days(warehouse, as_of, "yesterday", lookback_days),
    ]


def run_daily_cycle(
    warehouse: Warehouse, as_of: datetime, lookback_days: int = 1
) -> list[JobReport]:
    """Run the full daily pipeline, from the three raw sources to the HR outbox.

    Stage order also sets precedence when several sources contain the same punch: shard, then sales, then CRM.
    """
    return [
        *field_sales_to_punches(warehouse, as_of, lookback_days),
        publish_crm_days(warehouse, as_of, "yesterday", lookback_days),
        publish_crm_days(warehouse, as_of, "today"),
        *terminal_to_hr(warehouse, as_of),
    ]
