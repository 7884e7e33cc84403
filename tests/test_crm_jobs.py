from dataclasses import replace
from datetime import date

import pytest

from shiftledger import Rules
from shiftledger.operators.identity import build_crm_lookup, resolve_employees
from shiftledger.schemas import (
    CRM_DAY_HISTORY,
    CRM_DAYS,
    CRM_MAPPING,
    CRM_RECORDS,
    DEVICE_LOGS,
)
from tests.support import parse_ts, row_multiset, make_df, write_input_table

AS_OF = parse_ts("2024-01-15 21:30")


def record(start, end, day="2024-01-15", login="E1"):
    return dict(
        eng_id=login,
        punch_date=day,
        in_time=f"{day} {start}:00",
        out_time=end and f"{day} {end}:00",
    )


@pytest.fixture
def service(warehouse):
    records = [
        record("04:00", "12:00"),
        record("09:00", ""),
        record("09:00", "14:30", "2024-01-14"),
    ]
    write_input_table(warehouse, CRM_RECORDS, records)
    write_input_table(
        warehouse, CRM_MAPPING, [dict(employee_id="E1", new_e_code="50001")] * 2
    )
    write_input_table(warehouse, DEVICE_LOGS)
    return warehouse


@pytest.mark.parametrize(
    "keys, null_key_hides_unmapped, employees",
    [
        (["a"], True, {"code": 1, "b": 1}),
        (["a", "a"], True, {"code": 2, "b": 1}),
        (["a", None], True, {"code": 1}),
        ([], True, {"a": 1, "b": 1, None: 1}),
        (["a", None], False, {"code": 1, "b": 1, None: 1}),
    ],
)
def test_resolve_employees_handles_unmapped_logins(
    spark, keys, null_key_hides_unmapped, employees
):
    records_df = make_df(
        spark, CRM_RECORDS, [dict(eng_id=login) for login in ("a", "b", None)]
    )
    lookup_df = build_crm_lookup(
        make_df(
            spark,
            CRM_MAPPING,
            [dict(employee_id=key, new_e_code="code") for key in keys],
        )
    )
    resolved_df = resolve_employees(
        records_df,
        "eng_id",
        lookup_df,
        Rules(null_key_hides_unmapped=null_key_hides_unmapped),
    )
    assert row_multiset(resolved_df, "employee_id") == employees
