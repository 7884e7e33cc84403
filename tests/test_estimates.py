"""Test that sketches stay within their error bounds and that models beat a naive baseline on held-out data."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from shiftledger import schemas
from shiftledger.models.direction import infer_directions
from shiftledger.models.shift_length import impute_shift_lengths
from shiftledger.models.shift_patterns import shift_patterns
from shiftledger.models.terminal_load import forecast_load
from shiftledger.models.unusual_days import unusual_days
from shiftledger.plans.upkeep import summarize_headcount
from shiftledger.queries import estimates, sample
from shiftledger.queries.shared_sql import (
    EMPLOYEE_PUNCHES,
    PARSED_RECORDS,
    build_seconds_between_sql,
)
from shiftledger.reports import terminals, timesheets
from shiftledger.schemas import CRM_RECORDS, DEVICE_LOGS
from shiftledger.sources.files import read_input
from tests.support import (
    assert_same_rows,
    parse_ts,
    row_multiset,
    make_df,
    write_input_table,
    run_duckdb_sql,
)


@pytest.fixture(params=["sample", "hostile"])
def folder(request, data_dir, hostile_tables) -> str:
    return str(data_dir / "sf0.01" if request.param == "sample" else hostile_tables)


def test_approx_headcount_is_within_error_bound(spark, folder):
    exact_sql = f"""
        SELECT grain, CAST(date_trunc(grain, log_date) AS DATE) AS period_start, count(*) AS punches,
               count(DISTINCT empid) AS truth
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {EMPLOYEE_PUNCHES}) GROUP BY ALL
    """
    estimated_pdf = estimates.approx_headcount(spark, folder).toArrow().to_pandas()
    joined_pdf = estimated_pdf.merge(
        run_duckdb_sql(folder, exact_sql).to_pandas(), "outer"
    )
    assert (
        (joined_pdf.employees - joined_pdf.truth).abs()
        <= np.maximum(2, 0.05 * joined_pdf.truth)
    ).all()


def test_headcount_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    punches_df = spark.range(600_000).selectExpr(
        "concat('S', id % 400000) AS user_id",
        "TIMESTAMP_NTZ '2024-03-04' + INTERVAL 1 SECOND * id AS log_date",
        "'' AS c1",
    )
    sketches_df = timesheets.build_daily_sketches(punches_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 20_000
    assert timesheets.headcount(sketches_df).where(
        "grain = 'week'"
    ).first().employees == pytest.approx(400_000, rel=0.05)


def test_partial_headcount_refresh_preserves_other_days(spark, warehouse):
    write_input_table(
        warehouse,
        DEVICE_LOGS,
        [dict(user_id="1", log_date=f"2024-03-0{day} 09:00") for day in (4, 5)],
    )
    summarize_headcount(warehouse)
    warehouse.table(DEVICE_LOGS).append(warehouse.read(DEVICE_LOGS))
    summarize_headcount(warehouse, first_day=date(2024, 3, 5))
    sketches_df = warehouse.read(schemas.HEADCOUNT_SKETCHES)
    assert row_multiset(sketches_df, "work_day", "punches") == {
        (date(2024, 3, 4), 1): 1,
        (date(2024, 3, 5), 2): 1,
    }


def test_lag_quantiles_are_observed_values_within_rank_error_bound(spark, folder):
    lags = run_duckdb_sql(
        folder,
        f"SELECT device_id, {build_seconds_between_sql('log_date', 'created_date')} AS lag FROM device_logs",
    )
    lags_by_device = {
        device_id: np.sort(group.lag)
        for device_id, group in lags.drop_null().to_pandas().groupby("device_id")
    }
    rows = estimates.approx_upload_lag_quantiles(spark, folder).collect()
    assert {row.device_id: row.punches for row in rows} == {
        device_id: len(device_lags) for device_id, device_lags in lags_by_device.items()
    }
    for device_id, count, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            ranks = np.flatnonzero(lags_by_device[device_id] == value) + 1
            assert np.abs(ranks - probability * count).min() <= 0.005 * count + 1


def assert_heavy_hitter_estimates(punches_df):
    exact_counts = row_multiset(
        punches_df.dropna(subset=["device_id", "user_id"]), "device_id", "user_id"
    )
    device_totals = row_multiset(
        punches_df.dropna(subset=["device_id", "user_id"]), "device_id"
    )
    heavy_hitters = {
        (row.device_id, row.user_id): row
        for row in terminals.heavy_badges(punches_df).collect()
    }
    assert heavy_hitters and set(heavy_hitters) >= {
        key
        for key, count in exact_counts.items()
        if count > 0.02 * device_totals[key[0]]
    }
    for key, row in heavy_hitters.items():
        assert (
            row.terminal_punches == device_totals[key[0]]
            and exact_counts[key] >= 0.015 * row.terminal_punches
        )
        assert (
            abs(row.estimated_punches - exact_counts[key])
            <= 0.005 * row.terminal_punches
        )


def test_finds_heavy_hitter_badges(spark, folder):
    assert_heavy_hitter_estimates(read_input(spark, folder, DEVICE_LOGS))


def test_finds_heavy_hitter_badges_when_cardinality_exceeds_sketch_capacity(spark):
    badge_expr = "CASE WHEN id % 1000 < 21 THEN '' WHEN id % 1000 < 35 THEN 'b' WHEN id < 9000 THEN 'c' ELSE string(id) END"
    assert_heavy_hitter_estimates(
        spark.range(200_000).selectExpr("1L AS device_id", f"{badge_expr} AS user_id")
    )


def test_clock_skew_correction_recovers_approximate_punch_times(spark):
    rng = random.Random(0)
    rows = []
    expected_times = {}
    clock_offsets = {1: timedelta(0), 2: timedelta(hours=4), 3: -timedelta(days=8800)}
    for log_id in range(90):
        device_id = log_id % 3 + 1
        event_time = parse_ts("2024-02-23 06:00") + timedelta(minutes=7 * log_id)
        arrival_time = event_time + timedelta(seconds=rng.choice([2, 30, 3000]))
        rows.append(
            dict(
                device_log_id=log_id,
                device_id=device_id,
                log_date=event_time + clock_offsets[device_id],
                created_date=arrival_time,
            )
        )
        if clock_offsets[device_id]:
            expected_times[log_id] = event_time + timedelta(seconds=2)
    repaired_df = terminals.clock_repairs(make_df(spark, DEVICE_LOGS, rows))
    assert (
        dict(row_multiset(repaired_df, "device_log_id", "likely_time").elements())
        == expected_times
    )


def test_shift_length_model_beats_global_median_baseline(spark, folder):
    shifts_sql = f"""
        SELECT eng_id, started AS in_time, max(minutes) FILTER (minutes > 0 AND minutes <= 1440) AS actual_minutes
        FROM (SELECT *, (epoch_us(ended) - epoch_us(started)) / 6e7 AS minutes FROM {PARSED_RECORDS})
        WHERE eng_id IS NOT NULL AND year(started) > 1 GROUP BY ALL
    """
    is_training_row = "in_time < DATE '2024-03-01' AND actual_minutes IS NOT NULL"
    result = estimates.impute_crm_out_time(spark, folder).toArrow()
    expected = run_duckdb_sql(
        folder, f"FROM ({shifts_sql}) WHERE NOT ({is_training_row})"
    )
    assert_same_rows(result.drop_columns("predicted_minutes"), expected)

    scored_pdf = result.to_pandas()
    train_pdf = run_duckdb_sql(
        folder, f"FROM ({shifts_sql}) WHERE {is_training_row}"
    ).to_pandas()
    assert scored_pdf.predicted_minutes.between(1, 1440).all()
    if scored_pdf.actual_minutes.count() >= 500:
        baseline_mae = (
            (scored_pdf.actual_minutes - train_pdf.actual_minutes.median()).abs().mean()
        )
        assert (
            scored_pdf.actual_minutes - scored_pdf.predicted_minutes
        ).abs().mean() <= 0.6 * baseline_mae


def test_shift_length_model_has_no_target_leakage(spark, data_dir):
    records_df = read_input(spark, data_dir / "sf0.001", CRM_RECORDS)
    masked_df = records_df.withColumn(
        "out_time", when(col("in_time") < "2024-03", col("out_time"))
    )
    full_result_df, masked_result_df = (
        impute_shift_lengths(df, sample.SCORING_START)
        for df in (records_df, masked_df.repartition(5))
    )
    assert row_multiset(full_result_df.drop("actual_minutes")) == row_multiset(
        masked_result_df.drop("actual_minutes")
    )


def test_direction_model_meets_accuracy_threshold(spark, folder):
    expected_sql = f"""
        SELECT shard_month, device_log_id, direction AS recorded FROM {EMPLOYEE_PUNCHES}
        WHERE device_id IS NOT NULL AND shard_month >= '2024-03'
    """
    result = estimates.infer_punch_direction(spark, folder).toArrow()
    assert_same_rows(
        result.drop_columns(["p_out", "predicted"]),
        run_duckdb_sql(folder, expected_sql),
    )
    scored_pdf = result.to_pandas()
    assert (
        scored_pdf.p_out.between(0, 1).all()
        and ((scored_pdf.predicted == "out") == (scored_pdf.p_out >= 0.5)).all()
    )
    if len(labeled_pdf := scored_pdf.dropna()) >= 2000:
        assert (labeled_pdf.predicted == labeled_pdf.recorded).mean() >= 0.85


def test_direction_model_has_no_target_leakage(spark, data_dir):
    punches_df = read_input(spark, data_dir / "sf0.001", DEVICE_LOGS)
    masked_df = punches_df.withColumn(
        "c1", when(col("shard_month") < "2024-03", col("c1"))
    )
    full_result_df, masked_result_df = (
        infer_directions(df, "2024-03").drop("recorded")
        for df in (punches_df, masked_df)
    )
    assert_same_rows(full_result_df.toArrow(), masked_result_df.toArrow())


def test_forecast_beats_per_terminal_mean_baseline(spark, folder):
    hourly_sql = """
        WITH grid AS (
            SELECT device_id, count(*) / (38 * 24) AS mean,
                   TIMESTAMP '2024-03-07' + to_hours(unnest(range(168))) AS hour_start
            FROM device_logs WHERE device_id IS NOT NULL AND log_date >= '2024-01-29' AND log_date < '2024-03-07'
            GROUP BY device_id
        )
        SELECT g.*, count(log_date) AS actual_punches
        FROM grid g LEFT JOIN device_logs d ON d.device_id = g.device_id AND date_trunc('hour', log_date) = hour_start
        GROUP BY ALL
    """
    result = estimates.forecast_terminal_load(spark, folder).toArrow()
    expected = run_duckdb_sql(folder, hourly_sql)
    assert_same_rows(
        result.drop_columns("forecast_punches"), expected.drop_columns("mean")
    )
    forecast_pdf = result.to_pandas()
    baseline_pdf = expected.to_pandas()
    assert (
        np.isfinite(forecast_pdf.forecast_punches).all()
        and (forecast_pdf.forecast_punches >= 0).all()
    )
    if forecast_pdf.actual_punches.sum() >= 2000:
        baseline_mae = (baseline_pdf.actual_punches - baseline_pdf["mean"]).abs().mean()
        assert (
            forecast_pdf.actual_punches - forecast_pdf.forecast_punches
        ).abs().mean() <= 0.7 * baseline_mae


@pytest.mark.parametrize("first_day", [sample.FIRST_DAY, date(2024, 3, 5)])
def test_forecast_ignores_punches_outside_training_window(spark, data_dir, first_day):
    punches_df = read_input(spark, data_dir / "sf0.001", DEVICE_LOGS)
    train_df = punches_df.where(
        col("log_date").cast("date").between(first_day, sample.FORECAST_CUTOFF_DATE)
    )
    forecast_dfs = (
        forecast_load(df, first_day, sample.FORECAST_CUTOFF_DATE)
        for df in (punches_df, train_df)
    )
    full_result, train_only_result = (
        row_multiset(forecast_df.drop("actual_punches")) for forecast_df in forecast_dfs
    )
    assert (
        full_result == train_only_result
        and sum(forecast for *_, forecast in full_result) > 0
    )


def test_shift_pattern_clusters_meet_explained_variance_threshold(spark, folder):
    punch_times_sql = f"""
        SELECT DISTINCT empid, log_date, hour(log_date) AS hour FROM {EMPLOYEE_PUNCHES} WHERE device_id IS NOT NULL
    """
    hourly_counts = (
        run_duckdb_sql(folder, punch_times_sql)
        .to_pandas()
        .groupby(["empid", "hour"])
        .size()
        .unstack(fill_value=0)
    )
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 20]
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)

    clusters_pdf = (
        estimates.shift_pattern_clusters(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index("empid")
        .sort_index()
    )
    assert (
        clusters_pdf.punch_times.to_dict() == hourly_counts.sum(axis=1).to_dict()
        and clusters_pdf.pattern_id.between(0, 4).all()
    )
    residuals = profiles - profiles.groupby(clusters_pdf.pattern_id).transform("mean")
    assert np.allclose(clusters_pdf.distance, np.linalg.norm(residuals, axis=1))
    if len(clusters_pdf) >= 100:
        assert (clusters_pdf.distance**2).sum() <= 0.55 * (
            (profiles - profiles.mean()) ** 2
        ).to_numpy().sum()


def test_models_handle_missing_training_data(spark):
    base_punch = dict(shard_month="2024-03", device_id=1, user_id="50001")
    rows = [
        dict(base_punch, device_log_id=n, log_date=f"2024-03-08 09:{n:02d}")
        for n in range(20)
    ]
    punches_df = make_df(spark, DEVICE_LOGS, rows)
    shift_df = make_df(
        spark, CRM_RECORDS, [dict(eng_id="E1", in_time="2024-03-08 09:00:00")]
    )
    assert row_multiset(infer_directions(punches_df, "2024-03"), "p_out") == {0.5: 20}
    assert row_multiset(
        impute_shift_lengths(shift_df, sample.SCORING_START), "predicted_minutes"
    ) == {480: 1}
    assert row_multiset(shift_patterns(punches_df)) == {("50001", 20, 0, 0): 1}
    assert row_multiset(shift_patterns(punches_df.limit(0))) == {}
    assert (
        row_multiset(
            forecast_load(punches_df, sample.FIRST_DAY, sample.FORECAST_CUTOFF_DATE)
        )
        == {}
    )


def test_unusual_days_flags_only_injected_anomalies(spark):
    rng = random.Random(0)
    punches = []
    tasks = []
    records = []
    for day_index in range(20):
        day = parse_ts("2024-02-01") + timedelta(days=day_index)
        jitter = timedelta(minutes=rng.randint(-15, 15))
        # Terminal anomaly: a guard who starts around midnight uses a different terminal on one day.
        for hours in (23.7, 31.7):
            punch_time = day + jitter + timedelta(hours=hours)
            punches.append(
                dict(
                    user_id="50001",
                    device_id=2 if day_index == 5 else 1,
                    log_date=punch_time,
                )
            )
        # Travel anomaly: a sales rep travels 110 km instead of 11 km on one day.
        for hours, latitude in ((9, 20), (17, 21 if day_index == 10 else 20.1)):
            time_fields = dict(
                punch_date=day.date(), in_time=day + jitter + timedelta(hours=hours)
            )
            visit = dict(
                user_erp_id="S1",
                day_start_type=0,
                activity_type="",
                latitude=latitude,
                longitude=70,
            )
            tasks.append(visit | time_fields)
        # Start and length anomalies: an engineer starts five hours late on one day and works six extra hours on another.
        start = day + jitter + timedelta(hours=14 if day_index == 12 else 9)
        end = start + timedelta(hours=14 if day_index == 15 else 8)
        records.append(
            dict(
                eng_id="E1",
                punch_date=day.date(),
                in_time=str(start),
                out_time=str(end),
            )
        )
    punches.append(dict(user_id="newcomer", device_id=1, log_date="2024-02-01 03:00"))

    tables = [
        (DEVICE_LOGS, punches),
        (schemas.TASKS, tasks),
        (CRM_RECORDS, records),
        (schemas.SALES_MAPPING, []),
    ]
    tables.append((schemas.CRM_MAPPING, [dict(employee_id="E1", new_e_code="50002")]))
    scored_days = unusual_days(
        *(make_df(spark, spec, rows) for spec, rows in tables)
    ).collect()
    assert len(scored_days) == 61 and [
        row.empid for row in scored_days if row.score is None
    ] == ["newcomer"]
    flagged = {
        (row.empid, row.work_day.day, row.main_reason)
        for row in scored_days
        if row.is_unusual
    }
    assert flagged == {
        ("50001", 6, "terminal"),
        ("S1", 11, "travel"),
        ("50002", 13, "start"),
        ("50002", 16, "length"),
    }


def test_rotating_shifts_and_missing_punches_cause_no_false_positives_or_negatives(
    spark,
):
    punches = []
    for day_index in range(28):
        start = parse_ts("2024-02-01") + timedelta(
            days=day_index, hours=(6, 14, 22, 14)[day_index // 7]
        )
        # (in, out) offsets in hours from the usual start: two missing punches, a late start and a 13-hour shift.
        offsets = {2: (None, 8), 4: (0, None), 10: (3, 11), 17: (0, 13)}.get(
            day_index, (0, 8)
        )
        events = (
            (start + timedelta(hours=offset), direction)
            for offset, direction in zip(offsets, ("in", "out"))
            if offset is not None
        )
        punches += [
            dict(user_id="50001", device_id=1, log_date=punch_time, c1=direction)
            for punch_time, direction in events
        ]
    other_specs = (
        schemas.TASKS,
        CRM_RECORDS,
        schemas.SALES_MAPPING,
        schemas.CRM_MAPPING,
    )
    scored_days = unusual_days(
        make_df(spark, DEVICE_LOGS, punches),
        *(make_df(spark, spec, []) for spec in other_specs),
    ).collect()
    assert sorted(row.work_day.day for row in scored_days) == list(range(1, 29))
    assert {
        (row.work_day.day, row.main_reason) for row in scored_days if row.is_unusual
    } == {(11, "start"), (18, "length")}


def test_unusual_workdays_has_unique_keys_and_low_anomaly_rate(spark, data_dir):
    scored_pdf = (
        estimates.unusual_workdays(spark, str(data_dir / "sf0.01"))
        .toArrow()
        .to_pandas()
    )
    assert not scored_pdf.duplicated(["empid", "work_day"]).any()
    assert 0 < scored_pdf.is_unusual.mean() < 0.05
