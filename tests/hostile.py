"""Generate small random input tables dominated by ties, nulls, duplicates and boundary values.

All people, IDs and API responses here, including the malformed ones, are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from shiftledger import schemas
from tests.support import make_arrow_table

BADGES = [
    "50001",
    "50001T",
    "50002",
    "6000299",
    "6000288",
    "71",
    " 50001",
    "40001",
    "५०००१",
    "7😀😀😀😀😀",
    "SE1",
    "",
    None,
]
LOGINS = ["S1", "S2", "S3", "s1", "S1 ", "50002", "Sé", "S4", "S5", "S6", "S7", ""]
ENGINEERS = ["E1", "E2", "E3", "e1", "50001", "", None]
CODES = ["50001", "50002", "60002", "40001", "50001T", "", None]
# Month ends, the run dates of the predefined queries, and 10 March, when DST skips 02:00 to 03:00 in some time zones.
DAYS = [date(2024, 1, 31), date(2024, 2, 28), date(2024, 2, 29)] + [
    date(2024, 3, n) for n in (1, 6, 7, 10, 11, 13, 14)
]
HOURS = [0, 0, 2.5, 5.5, 9, 9, 11, 16, 20, 22]
SECONDS = [0, 0, 0, -1e-6, 1e-6, -5, 10, 10.000001, 40, 60, 80, 300, 1020, 1860]
MALFORMED_RESPONSES = [
    None,
    "",
    " ",
    "<html>",
    "null",
    '{"Message": "later"}',
    "[",
    "{} x",
    "[] x",
    "[1]",
    "[null]",
    "7",
]
MALFORMED_RESPONSES += ['[]],"error":["x"', '{}],"x":[1', '{}],"closed":true} junk']


class _AdversarialDataGenerator(random.Random):
    def time(self, day: date | None = None) -> datetime:
        start = datetime.fromordinal((day or self.choice(DAYS)).toordinal())
        return start + timedelta(hours=self.choice(HOURS), seconds=self.choice(SECONDS))

    def usually(self, value, *alternatives):
        return value if self.random() < 0.85 else self.choice(alternatives)

    def later(self, timestamp: datetime | None) -> datetime:
        seconds = self.choice(
            [
                0,
                0,
                -1.5,
                300,
                300.5,
                1020,
                1021,
                3600,
                3601,
                7200,
                30 * 86400,
                30 * 86400 + 1,
            ]
        )
        return timestamp + timedelta(seconds=seconds) if timestamp else self.time()

    def with_repeats(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 5)

    def device_logs(self) -> list[dict]:
        rows = []
        for shard in ("2023-12", "2024-02", "2024-03", "2024-04"):
            log_id = -3
            for _ in range(220):
                log_id += self.choice([1, 1, 2, 2**20, 2**21, 2**41])
                timestamp = self.usually(
                    self.time(), None, self.time(), self.time(date(1969, 12, 31))
                )
                rows.append(
                    dict(
                        shard_month=shard,
                        device_log_id=log_id,
                        device_id=self.choice([1, 1, 2, -3, None]),
                        user_id=self.choice(BADGES),
                        log_date=timestamp,
                        c1=self.choice(
                            [
                                "in",
                                "in",
                                "out",
                                "out",
                                " IN",
                                "Out ",
                                "\tin",
                                "",
                                "break",
                                None,
                            ]
                        ),
                        created_date=self.usually(self.later(timestamp), None),
                    )
                )
        return rows

    def punch_log(self, device_logs: list[dict]) -> list[dict]:
        ingested_logs = [
            row
            for index, row in enumerate(device_logs[:660])
            if index % 220 < 150 and self.random() < 0.6
        ]
        return [
            dict(
                log_id=2**33 + 3 * index,
                shard_month=self.usually(
                    row["shard_month"], row["shard_month"].replace("20", "19", 1)
                ),
                frt_log_id=row["device_log_id"],
                device_id=self.usually(row["device_id"], None, 9),
                user_id=self.usually(row["user_id"], None, "50009"),
                log_date=(
                    row["log_date"]
                    if index % 90 < 40
                    else self.choice([None, datetime(2024, 3, 1)])
                ),
                log_type=row["c1"],
                frt_created_date=row["created_date"],
            )
            for index, row in enumerate(ingested_logs)
        ]

    def hr_outbox(self, punch_log: list[dict]) -> list[dict]:
        rows = [
            dict(
                id=self.usually(row["log_id"], row["log_id"] + 1, row["log_id"] + 900),
                empid=self.usually((row["user_id"] or "")[:5], "59999"),
                punch_date_time=self.usually(row["log_date"], None),
                rp_created_date=self.later(row["frt_created_date"]),
                record_last_updated=self.usually(self.time(), None),
                is_read=self.choice(["0", "1", "1", "1 ", None]),
            )
            for row in self.choices(punch_log, k=150)
        ]
        return self.with_repeats(rows)

    def cursors(self) -> list[dict]:
        positions = [
            ("FRT_TO_PS", 2**33 + 300),
            ("FRT_TO_PS", 5),
            ("FRT_TO_PS", None),
            ("frt_to_ps", 2**40),
            (None, 1),
        ]
        return [
            dict(config_name=name, param1_int=position) for name, position in positions
        ]

    def entry(self) -> dict:
        fields = dict(
            UserErpId=self.usually(self.choice(LOGINS), None),
            UserStatus=self.usually("Active", "active", "Active ", "Left", None),
            ManagerErpId=self.usually("S2", None, "S3"),
            UserDesignation=self.usually("Officer", "Lead"),
            LastUpdatedAtAsEpochTime=self.choice([1, 2, -(2**63), None]),
            IsFieldUser=self.choice([True, False, None]),
            Extras={"UserName": 1},
            username=2,
        )
        return {key: value for key, value in fields.items() if self.random() < 0.95}

    def roster_payloads(self) -> list[dict]:
        fetch_times = [self.time(day) for day in DAYS[1:]] + [
            datetime(2024, 3, 14, 23, 0, n) for n in range(3)
        ]
        pages = [
            (fetched_at, json.dumps([self.entry() for _ in range(size)]))
            for fetched_at in fetch_times
            for size in (0, 7, 9)
        ]
        invalid_bodies = [
            *MALFORMED_RESPONSES,
            '[{"UserName": 5}]',
            '[{"UserRank": "5"}]',
            '[{"IsFieldUser": 1}]',
        ]
        pages += [
            (fetched_at, self.choice(invalid_bodies))
            for fetched_at in fetch_times[3:4] + fetch_times[-3:]
        ]
        return [
            dict(payload_id=index, fetched_at=fetched_at, body=body)
            for index, (fetched_at, body) in enumerate(pages)
        ]

    def roster(self) -> list[dict]:
        defaults = {
            schemas.TEXT: "",
            schemas.LONG: 0,
            schemas.FLAG: False,
            schemas.TIME: datetime(2024, 3, 7),
        }
        logins = LOGINS[1:] + [f"U{n}" for n in range(40)]
        return [
            {
                name: defaults[data_type]
                for name, data_type in schemas.ROSTER.columns.items()
            }
            | dict(
                user_erp_id=login,
                manager_erp_id=self.usually(
                    self.choice(logins), "gone", login, *logins[-4:]
                ),
                region_erp_id=self.choice(["R1", "R2", "", "*"]),
                hq=self.choice(["A", "B", "", "*"]),
                user_designation=self.choice(["Officer", "Lead"]),
                user_status="Active",
                is_field_user=self.usually(True, False),
                last_updated_at_as_epoch_time=self.choice([1, 2]),
            )
            for login in self.with_repeats(logins)
        ]

    def timeline(self, day: date) -> str:
        def random_timestamp() -> str | None:
            timestamp = self.time(day).isoformat(timespec="seconds") + self.choice(
                ["", "", ".5", ".9999999"]
            )
            edge_cases = [
                None,
                None,
                "0001-01-01T00:00:00",
                "0001-01-01T00:00:00.0000000Z",
            ]
            return self.usually(
                timestamp,
                *edge_cases * 3,
                timestamp + "Z",
                timestamp + "\n",
                "2024-02-30T09:00:00",
                "",
                5,
            )

        activities = [
            dict(
                TransactionId=self.usually(self.randrange(3), *[None] * 9, 1.5, "1"),
                DayStartType=self.choice([0, 1, None]),
                ActivityType=self.choice(
                    ["Day Start", "Day End (Normal)", "Visit", None]
                ),
                InTime=random_timestamp(),
                OutTime=random_timestamp(),
                Latitude=self.choice([12.34567, 12, None]),
            )
            for _ in range(self.randrange(4))
        ]
        document = dict(
            ErpId=self.usually(self.choice(LOGINS), None, None, 7),
            Date=self.usually(
                f"{day}T00:00:00", str(day), "2024-03-05", "soon", "", None
            ),
            UserTimelineDay=self.usually(activities, None, "x"),
        )
        return json.dumps(document, indent=self.choice([None, 1]))

    def timeline_payloads(self) -> list[dict]:
        requests = [(self.choice(LOGINS), self.choice(DAYS[-4:])) for _ in range(160)]
        responses = [
            dict(
                user_erp_id=login,
                punch_date=day,
                fetched_at=self.time(day),
                body=self.usually(self.timeline(day), *MALFORMED_RESPONSES),
            )
            for login, day in requests
        ]
        return [
            dict(response, payload_id=index)
            for index, response in enumerate(self.with_repeats(responses))
        ]

    def tasks(self) -> list[dict]:
        def make_task(day: date) -> dict:
            nearby_days = [
                day,
                day,
                day,
                day - timedelta(days=1),
                day + timedelta(days=1),
            ]
            return dict(
                user_erp_id=self.choice(LOGINS),
                punch_date=day,
                transaction_id=self.randrange(3),
                day_start_type=self.usually(0, 1, -1),
                in_time=self.usually(self.time(self.choice(nearby_days)), None),
                out_time=self.choice([self.time(self.choice(nearby_days)), None]),
                activity_type=self.choice(
                    ["Day Start", "Day End (Normal)", "DAY END x", "Visit", "Visit", ""]
                ),
                latitude=self.usually(self.randrange(-6, 6) / 100, 90, -90, 91),
                longitude=self.usually(
                    self.randrange(-12, 12) / 100, 180, -181, float("nan")
                ),
                created_at=self.time(self.choice(nearby_days)),
                updated_at=self.time(),
            )

        return self.with_repeats([make_task(self.choice(DAYS)) for _ in range(700)])

    def crm_records(self) -> list[dict]:
        def random_timestamp(day: date) -> str | None:
            timestamp = str(self.time(self.usually(day, *DAYS)))
            edge_cases = [
                None,
                "",
                "n/a",
                timestamp + " ",
                timestamp[:10],
                "0001-01-01 00:00:00",
                "0000-01-01 00:00:00",
            ]
            return self.usually(
                timestamp,
                *edge_cases,
                "2024-03-13 24:00:00",
                "2024-03-13 23:59:60",
                "9999-12-31 18:00:00",
            )

        rows = [
            dict(
                eng_id=login,
                punch_date=self.usually(day, None),
                in_time=random_timestamp(day),
                out_time=random_timestamp(day),
            )
            for login, day in zip(
                self.choices(ENGINEERS, k=250), self.choices(DAYS, k=250)
            )
        ]
        return self.with_repeats(rows)

    def mapping(
        self, key_column: str, logins: list, include_null_key: bool
    ) -> list[dict]:
        keys = (
            self.choices(logins[:3], k=5)
            + [" " + logins[3].upper()]
            + [None] * include_null_key
        )
        return self.with_repeats(
            [{key_column: login, "new_e_code": self.choice(CODES)} for login in keys]
        )


def write_adversarial_tables(
    output_dir: Path, seed: int, null_keys: bool = False
) -> Path:
    """Write all input tables to `output_dir`. If `null_keys` is set, add a null-key row to both mapping tables."""
    generator = _AdversarialDataGenerator(seed)
    device_logs = generator.device_logs()
    punch_log = generator.punch_log(device_logs)
    tables = [
        (schemas.DEVICE_LOGS, device_logs),
        (schemas.PUNCH_LOG, punch_log),
        (schemas.HR_OUTBOX, generator.hr_outbox(punch_log)),
        (schemas.CURSORS, generator.cursors()),
        (schemas.ROSTER_PAYLOADS, generator.roster_payloads()),
        (schemas.ROSTER, generator.roster()),
        (schemas.TIMELINE_PAYLOADS, generator.timeline_payloads()),
        (schemas.TASKS, generator.tasks()),
        (schemas.CRM_RECORDS, generator.crm_records()),
        (schemas.SALES_MAPPING, generator.mapping("sales_id", LOGINS, null_keys)),
        (schemas.CRM_MAPPING, generator.mapping("employee_id", ENGINEERS, null_keys)),
    ]
    for spec, rows in tables:
        pq.write_table(
            make_arrow_table(spec, generator.sample(rows, len(rows))),
            output_dir / f"{spec.name}.parquet",
        )
    return output_dir
