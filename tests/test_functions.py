import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import array, col, explode, expr, lit
from pyspark.sql.types import DataType

from shiftledger import Rules
from shiftledger.functions import badges, clock
from shiftledger.functions.documents import parse_json_strict
from shiftledger.functions.places import haversine_km
from tests.support import parse_ts


def apply_column_function(spark, function, texts) -> dict:
    df = spark.range(1).select(explode(array(*map(lit, texts))).alias("text"))
    return dict(df.select("text", function(col("text"))).collect())


def test_parse_timestamp_ntz_requires_exact_format(spark):
    expected = {
        "2024-01-15T09:00:00": parse_ts("2024-01-15 09:00"),
        "2024-01-15T09:00:00.5": parse_ts("2024-01-15 09:00:00.5"),
        "2024-01-15T09:00:00.9999999999999": parse_ts("2024-01-15 09:00:00.999999"),
        "2024-03-10T02:30:00": parse_ts("2024-03-10 02:30"),
    } | dict.fromkeys(
        [
            "2024-01-15T09:00:00Z",
            "2024-01-15T09:00:00+05:30",
            "2024-01-15T09:00:00.",
            "2024-01-15T09:00:00\n",
            " 2024-01-15T09:00:00",
            "2024-01-15 09:00:00",
            "2024-01-15T9:00:00",
            "2024-01-15T24:00:00",
            "2024-01-15T23:59:60",
            "2023-02-29T09:00:00",
            "0000-01-01T09:00:00",
            "२०२४-01-15T09:00:00",
            "2024-01-15",
            "",
        ]
    )
    assert (
        apply_column_function(
            spark, lambda text: clock.parse_timestamp_ntz(text, "T"), expected
        )
        == expected
    )


def test_timestamp_arithmetic_ignores_session_timezone_dst_gap(spark):
    in_gap = clock.timestamp_ntz_lit(parse_ts("2024-03-10 02:31:07.5"))
    before_gap = clock.timestamp_ntz_lit(parse_ts("2024-03-10 01:00"))
    result = spark.range(1).select(
        clock.floor_time(in_gap, timedelta(minutes=5)),
        clock.floor_time(in_gap, clock.WEEK),
        clock.floor_seconds(in_gap - before_gap),
        clock.floor_seconds(before_gap - in_gap),
    )
    assert tuple(result.first()) == (
        parse_ts("2024-03-10 02:30"),
        parse_ts("2024-03-04"),
        5467,
        -5468,
    )


def test_timestamp_ntz_lit_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        clock.timestamp_ntz_lit(datetime.now(timezone.utc))


def test_badge_owner_truncates_only_company_codes(spark):
    expected = {
        "50001T": "50001",
        "71": "71",
        "SE0000001": "SE0000001",
        " 500012": " 500012",
        "५०००१T": "५०००१T",
    }
    assert apply_column_function(spark, badges.badge_owner, expected) == expected


def test_hr_prefixes_are_configurable(spark):
    expected = {"41": True, "51": False, " 41": False, "": False}
    assert (
        apply_column_function(
            spark,
            lambda badge: badges.is_hr_eligible(badge, Rules(hr_prefixes=("4",))),
            expected,
        )
        == expected
    )


def test_parse_json_strict_requires_single_value_matching_schema(spark):
    schema = DataType.fromDDL(
        "name string, size bigint, weight float, parts array<struct<name: string>>"
    )
    valid = [
        "{}",
        ' {"name": null}\n',
        '{"name": "a", "size": 1, "weight": 1}',
        '{"Name": 5}',
        '{"parts": [{}]}',
    ]
    # Synthetic documents that are deliberately malformed or violate the schema.
    invalid = [
        *(
            "",
            "null",
            "[{}]",
            "{} {}",
            "{},{}",
            "{}]",
            "{}}",
            '{"name": "a"',
            "{'name': 'a'}",
            '{"name": "a",}',
        ),
        *(
            '{"name": 5}',
            '{"name": {}}',
            '{"size": "1"}',
            '{"size": 1.5}',
            '{"size": ""}',
            '{"weight": "NaN"}',
        ),
        *(
            '{"parts": {}}',
            '{"parts": ""}',
            '{"parts": [null]}',
            '{"parts": [1]}',
            '{"parts": [{"name": true}]}',
        ),
    ]
    accepted = apply_column_function(
        spark, lambda body: parse_json_strict(body, schema).isNotNull(), valid + invalid
    )
    assert accepted == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


@pytest.mark.parametrize(
    "ddl, sound",
    [("name string", '{"name": "a"}'), ("array<struct<name: string>>", "[{}]")],
)
def test_parse_json_strict_rejects_fuzzed_invalid_json(spark, ddl, sound):
    # Synthetic fuzz inputs that try to close and reopen the JSON wrapper around the document.
    rng = random.Random(0)
    tokens = [
        *'[]{},:" \\1',
        sound,
        "]}",
        "],",
        '"values":[',
        '"error":["x"',
        '"closed":true}',
        '"corrupt":null',
        "//",
    ]
    bodies = {
        sound + "".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(8000)
    }
    bodies |= {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(4000)}
    bodies |= {
        sound + suffix
        for suffix in (
            '],"x":[1',
            '],"closed":true} junk',
            f'],"values":[{sound}',
            f",{sound}]}}",
        )
    }
    accepted = apply_column_function(
        spark,
        lambda body: parse_json_strict(body, DataType.fromDDL(ddl)).isNotNull(),
        bodies,
    )
    assert accepted[sound]
    assert {type(json.loads(body)) for body in bodies if accepted[body]} == {
        type(json.loads(sound))
    }


def test_haversine_of_antipodal_points_is_half_circumference(spark):
    point, antipode = (
        expr(f"struct({lat}F AS latitude, {lon}F AS longitude)")
        for lat, lon in ((12, -94), (-12, 86))
    )
    assert spark.range(1).select(haversine_km(point, antipode)).first()[
        0
    ] == pytest.approx(20015.087, abs=0.001)
