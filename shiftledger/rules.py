"""Business rules that are configurable per installation."""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone


@dataclass(frozen=True)
class Rules:
    """Settings that control how punches are derived and which are exported to HR.

    Attributes:
        zone_offset: UTC offset of the local timestamps in all tables.
        hr_prefixes: Only badges that start with one of these prefixes are exported to HR.
        hr_id_width: Number of leading badge characters that form the HR employee id.
        mark_by_shard: Resume polling from the current shard's own high-water mark, instead of by punch date across
            all shards. A poll then reads no earlier month, so a fast clock in one cannot cause skipped rows.
        log_by_key: When catching up, log every shard row whose key is missing from the log, regardless of id, instead
            of only rows above each shard's high-water mark. Use this when files can arrive out of order.
        export_cursor: Name of the `cursors` row that tracks HR export progress.
        active_status: Roster status of the users whose timelines are loaded.
        day_start_activity: Field activity type that starts a working day.
        day_end_activity: Field activity type that ends a working day.
        shift_crm_times: Subtract `zone_offset` from service shift times, for consistency with previously published
            punches. Disable this after `repair_crm_shift` has corrected those punches.
        null_key_hides_unmapped: Use SQL NOT IN semantics to find unmapped logins, so a single null key in a
            mapping filters out every unmapped login.
        dedupe_across_shards: Deduplicate punches against all months before publishing, instead of against
            the month of the run only.
        ignore_case: Match mapping keys and activity types as a case-insensitive database would.
    """

    zone_offset: timedelta = timedelta(hours=5, minutes=30)
    hr_prefixes: tuple[str, ...] = ("5", "6", "7")
    hr_id_width: int = 5
    mark_by_shard: bool = False
    log_by_key: bool = False
    export_cursor: str = "FRT_TO_PS"
    active_status: str = "Active"
    day_start_activity: str = "Day Start"
    day_end_activity: str = "Day End (Normal)"
    shift_crm_times: bool = True
    null_key_hides_unmapped: bool = True
    dedupe_across_shards: bool = False
    ignore_case: bool = False

    def now(self) -> datetime:
        """Return the current time in the tables' time zone as a naive datetime."""
        return datetime.now(timezone(self.zone_offset)).replace(tzinfo=None)


DEFAULT_RULES = Rules()
