"""Test approximations against exact results, and models on held-out flights and injected faults."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    pmod,
    sqrt,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from airstrata import tables
from airstrata.marts import queries as marts
from airstrata.marts import summaries
from airstrata.models import faults, flight_outcomes, linear, regimes
from airstrata.models import queries as models
from airstrata.sources.scratch import Scratch
from airstrata.sql_statements import load_statement
from tests.comparison import run_sql
from tests.samples import (
    local_datetime,
    collect_multiset,
    count_jobs,
    make_df,
    make_raw_flights,
    collect_rows,
    session_settings,
)

JUNE = date(2024, 6, 1)


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def with_weather(spark, folder):
    return marts.departure_weather(spark, folder)


def get_exact_result(statement_name: str, folder: str) -> pd.DataFrame:
    return run_sql(load_statement(statement_name), folder).to_pandas()


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_delay_quantiles_are_within_rank_error(spark, folder):
    completed_flights = (
        get_exact_result("timed_flights", folder)
        .query("not cancelled_flag")
        .dropna(subset="dep_delay_min")
    )
    groups = completed_flights.groupby(
        ["origin_airport_dk", "flight_month"]
    ).dep_delay_min
    estimates = collect_rows(marts.approx_delay_quantiles(spark, folder))
    assert len(estimates) == groups.ngroups
    for origin, month, row_count, *quantiles in estimates:
        delays = groups.get_group((origin, month))
        assert row_count == len(delays) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (delays == value).any()
            assert (delays < value).sum() <= (probability + 0.001) * row_count + 1
            assert (delays <= value).sum() >= (probability - 0.001) * row_count - 1


def test_aircraft_are_counted_once_across_months(spark, odd_extract):
    flights = get_exact_result("inspected_flights", odd_extract).dropna(
        subset=["origin_code", "tail_num", "flight_date"]
    )
    flights = flights[flights.tail_num != ""]
    flights_by_period = pd.concat(
        [
            flights.assign(period=flights.flight_date.astype(str).str[:7]),
            flights.assign(period="all"),
        ]
    )
    exact_counts = flights_by_period.groupby(["origin_code", "period"]).tail_num.agg(
        ["size", "nunique"]
    )
    estimates = collect_rows(marts.approx_distinct_aircraft(spark, odd_extract))
    assert len(estimates) == len(exact_counts)
    for origin, period, row_count, approx_distinct in estimates:
        exact_row_count, exact_distinct = exact_counts.loc[origin, period]
        assert row_count == exact_row_count and is_close_count(
            approx_distinct, exact_distinct
        )


def test_busiest_routes_finds_heavy_hitters_when_routes_exceed_sketch_capacity(spark):
    row_id = col("id")
    frequent_origin = floor(sqrt(row_id / 2 % 40_000))
    raw_df = spark.range(300_000, numPartitions=3).select(
        when(row_id % 2 == 0, frequent_origin)
        .otherwise(-row_id)
        .cast("string")
        .alias("origin_code"),
        lit('"ö",').alias("dest_code"),
    )
    exact_counts = collect_multiset(raw_df)
    total = 300_000
    estimates = {
        (origin, dest): count
        for origin, dest, count in collect_rows(summaries.busiest_routes(raw_df))
    }
    assert {
        route for route, count in exact_counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    for route, estimate in estimates.items():
        assert (
            exact_counts[route] >= 0.0008 * total
            and abs(estimate - exact_counts[route]) <= 0.0001 * total
        )


def test_busiest_routes_is_empty_without_valid_routes(spark):
    assert summaries.busiest_routes(
        make_raw_flights(spark, {"dest_code": None})
    ).isEmpty()


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(
    spark, odd_extract
):
    raw_rows = run_sql(
        "SELECT *, date_trunc('month', timezone('UTC', processed_dttm))::DATE AS load "
        "FROM ods_flights",
        odd_extract,
    ).to_pylist()
    profile = collect_rows(marts.profile_raw_flights(spark, odd_extract))
    assert len(profile) == 30 * len({row["load"] for row in raw_rows})
    for month, column, row_count, null_count, approx_distinct in profile:
        values = [row[column] for row in raw_rows if row["load"] == month]
        assert (row_count, null_count) == (len(values), values.count(None))
        distinct_values = {value if value == value else "NaN" for value in values} - {
            None
        }
        assert is_close_count(approx_distinct, len(distinct_values)) and bool(
            approx_distinct
        ) == bool(distinct_values)


def test_delay_model_outperforms_visibility_baseline(with_weather):
    predictions = flight_outcomes.predict_departure_delay(with_weather, JUNE).toPandas()
    assert predictions.delay_probability.between(0, 1).all()
    baseline_auc = area_under_roc(
        predictions.delayed, -predictions.horiz_vision.fillna(math.inf)
    )
    assert (
        area_under_roc(predictions.delayed, predictions.delay_probability)
        > baseline_auc
    )


def test_cancellation_model_is_accurate_without_target_leakage(with_weather):
    scored_df = flight_outcomes.predict_cancellation(with_weather, JUNE)
    predictions = scored_df.toPandas()
    baseline_auc = area_under_roc(
        predictions.cancelled_flag, -predictions.horiz_vision.fillna(math.inf)
    )
    assert (
        area_under_roc(predictions.cancelled_flag, predictions.cancel_probability)
        > baseline_auc - 0.03
    )

    flipped_label = col("cancelled_flag") != (col("flight_date") >= JUNE)
    perturbed_df = with_weather.withColumns(
        {"cancelled_flag": flipped_label, "dep_delay_min": lit(0)}
    )
    rescored_df = flight_outcomes.predict_cancellation(
        perturbed_df.drop("cancellation_code"), JUNE
    )
    assert collect_multiset(rescored_df.drop("cancelled_flag")) == collect_multiset(
        scored_df.drop("cancelled_flag")
    )


def test_arrival_model_outperforms_constant_offset_baseline(with_weather):
    predictions = flight_outcomes.predict_arrival_delay(with_weather, JUNE).toPandas()
    assert (
        np.isfinite(predictions.predicted_arr_delay).all()
        and predictions.arr_delay_min.isna().any()
    )
    baseline_mse = (predictions.arr_delay_min - predictions.dep_delay_min).var(ddof=0)
    assert (
        (predictions.arr_delay_min - predictions.predicted_arr_delay) ** 2
    ).mean() < baseline_mse


def test_arrival_model_is_robust_to_extreme_outlier(with_weather):
    # Inject one synthetic training record with a corrupted arrival delay.
    outlier_df = with_weather.where(col("flight_date") < JUNE).where(
        "NOT cancelled_flag"
    )
    outlier_df = outlier_df.dropna(subset=["scheduled_dep", "dep_delay_min"]).limit(1)
    corrupted_df = with_weather.unionByName(
        outlier_df.withColumn("arr_delay_min", lit(10**9))
    )
    predictions = flight_outcomes.predict_arrival_delay(corrupted_df, JUNE).toPandas()
    assert (
        predictions.predicted_arr_delay - predictions.dep_delay_min
    ).abs().max() < 60


def test_models_return_default_predictions_without_training_data(with_weather):
    score_from = date(2024, 1, 1)
    cancellations_df = flight_outcomes.predict_cancellation(with_weather, score_from)
    assert set(collect_rows(cancellations_df, "cancel_probability")) == {(0.5,)}
    arrivals_df = flight_outcomes.predict_arrival_delay(with_weather, score_from)
    assert set(
        collect_rows(arrivals_df, col("predicted_arr_delay") - col("dep_delay_min"))
    ) == {(0.0,)}


@pytest.mark.parametrize(
    "query, scored",
    [
        (
            models.predict_departure_delay,
            "NOT cancelled_flag AND dep_delay_min IS NOT NULL",
        ),
        (
            models.predict_arrival_delay,
            "NOT cancelled_flag AND dep_delay_min IS NOT NULL",
        ),
        (models.predict_cancellation, "true"),
    ],
)
def test_each_june_flight_is_scored_once(spark, odd_extract, query, scored):
    june_df = marts.departure_weather(spark, odd_extract).where(
        col("flight_date") >= JUNE
    )
    expected = collect_multiset(
        june_df.dropna(subset="scheduled_dep").where(scored),
        *flight_outcomes.FLIGHT_KEY,
    )
    result_df = query(spark, odd_extract)
    assert (
        collect_multiset(
            result_df.dropna(subset=result_df.columns[-1]), *flight_outcomes.FLIGHT_KEY
        )
        == expected
    )


def test_fit_raises_when_not_converged(spark, folder, with_weather, monkeypatch):
    for module in (linear, regimes):
        monkeypatch.setattr(module, "GIVE_UP_AFTER", 2)
    for predict in (
        flight_outcomes.predict_cancellation,
        flight_outcomes.predict_arrival_delay,
    ):
        with pytest.raises(linear.ConvergenceError):
            predict(with_weather, JUNE)
    with pytest.raises(linear.ConvergenceError):
        models.weather_regimes(spark, folder)


def test_regime_clusters_converge_and_are_independent_of_partitioning(spark, folder):
    regimes_df = models.weather_regimes(spark, folder)
    assignments = regimes_df.toPandas()
    features = assignments[list(regimes.FEATURE_COLUMNS)].astype(float)
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(assignments.regime).mean()
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == assignments.regime).mean() > 0.99
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_multiset(
            models.weather_regimes(spark, folder)
        ) == collect_multiset(regimes_df)


def test_detects_injected_faults_but_not_level_shift(spark):
    # Synthetic readings: a noisy daily cycle, a level shift (cold front), three spikes and a stuck sensor.
    rng = random.Random(6)
    hours = range(600)
    temperatures = [
        8 * math.sin(hour / 3.8) + rng.gauss(0, 0.7) - 25 * (hour > 450)
        for hour in hours
    ]
    temperatures[0], temperatures[100], temperatures[598] = (
        -99.9,
        temperatures[100] + 25,
        99.9,
    )
    temperatures[200:206] = [temperatures[200]] * 6

    def make_reading(hour: int) -> dict:
        time = local_datetime("01-01 00:00") + timedelta(hours=hour)
        temperature = Decimal(f"{temperatures[hour]:.1f}")
        return {"station": "KJAC", "local_time": time, "air_temperature": temperature}

    calm_wind_readings = [
        make_reading(hour) | {"wind_speed": 2 * (hour % 12 == 0)} for hour in hours
    ]
    faults_df = faults.faulty_readings(
        make_df(spark, tables.STAGED_WEATHER.schema, calm_wind_readings)
    )
    injected_faults = [(hour, "spike") for hour in (0, 100, 598)] + [
        (hour, "stuck") for hour in range(201, 206)
    ]
    assert sorted(collect_rows(faults_df, "local_time", "measure", "fault")) == [
        (make_reading(hour)["local_time"], "air_temperature", fault)
        for hour, fault in sorted(injected_faults)
    ]


def make_healthy_readings(minutes_apart: int, count: int) -> list[dict]:
    """Generate synthetic readings on smooth cycles, so closely spaced ones often repeat a value."""

    def make_reading(minute: int) -> dict:
        daily, weekly = (
            math.sin(2 * math.pi * minute / period) for period in (1440, 9000)
        )
        return {
            "station": "KJAC",
            "local_time": local_datetime("01-01 00:00") + timedelta(minutes=minute),
            "air_temperature": Decimal(f"{6 * daily + 3 * weekly:.1f}"),
            "pressure_sea": Decimal(f"{760 + 4 * weekly + 0.3 * daily:.1f}"),
            "humidity": min(100, round(85 - 20 * daily)),
            "wind_speed": max(0, round(1 + 2 * weekly + daily)),
            "horiz_vision": Decimal("16.0") if weekly > -0.9 else Decimal("0.2"),
        }

    return [make_reading(i * minutes_apart) for i in range(count)]


def test_detects_consecutive_spikes_and_out_of_range_visibility(spark, monkeypatch):
    monkeypatch.setattr(faults, "STRETCH_READINGS", 101)
    readings = make_healthy_readings(60, 700)
    # Deliberately corrupted values. The mild spikes are within the normal seasonal range.
    extreme_spikes = {
        (hour, "air_temperature"): "99.9" for hour in (50, 100, 101, *range(400, 410))
    }
    mild_spikes = {(hour, "air_temperature"): "24.0" for hour in (200, 201, 202)}
    injected_faults = extreme_spikes | mild_spikes | {(300, "horiz_vision"): "999.9"}
    for (hour, measure), value in injected_faults.items():
        readings[hour][measure] = Decimal(value)
    faults_df = faults.faulty_readings(
        make_df(spark, tables.STAGED_WEATHER.schema, readings)
    )
    assert set(
        collect_rows(faults_df.where("fault = 'spike'"), "local_time", "measure")
    ) == {(readings[hour]["local_time"], measure) for hour, measure in injected_faults}


@pytest.mark.parametrize("minutes_apart", [1, 15])
def test_high_frequency_healthy_series_has_few_false_positives(spark, minutes_apart):
    readings_df = make_df(
        spark,
        tables.STAGED_WEATHER.schema,
        make_healthy_readings(minutes_apart, 20_000),
    )
    assert faults.faulty_readings(readings_df).count() <= 100


def test_flags_out_of_range_values_in_extract_with_few_false_positives(spark, folder):
    readings = get_exact_result("stage_weather", folder).dropna(subset="local_time")
    out_of_range = readings[
        (readings.air_temperature.astype(float).abs() > 90) | (readings.humidity > 100)
    ]
    spikes_df = models.detect_faulty_readings(spark, folder).where("fault = 'spike'")
    flagged_keys = set(collect_rows(spikes_df, "station", "local_time"))
    assert set(zip(out_of_range.station, out_of_range.local_time)) <= flagged_keys
    assert 0 < len(flagged_keys) <= 1.5 * len(out_of_range)


def test_flags_stuck_stations_in_extract_with_few_false_positives(spark, folder):
    readings = get_exact_result("stage_weather", folder).dropna(subset="local_time")
    values = readings.set_index(["station", "local_time"])[
        list(faults.TYPICAL_STEP_SIZES)
    ]
    values = values.astype(float).groupby(level=[0, 1]).min()
    is_repeat = (values == values.shift()).all(axis=1)
    run_lengths = is_repeat.groupby((~is_repeat).cumsum()).transform("sum")
    expected_keys = set(values.index[is_repeat & (run_lengths >= 3)])
    stuck_df = models.detect_faulty_readings(spark, folder).where("fault = 'stuck'")
    flagged_keys = set(collect_rows(stuck_df, "station", "local_time"))
    assert len(flagged_keys & expected_keys) >= 0.85 * max(
        len(expected_keys), len(flagged_keys)
    )


def test_series_partitioned_by_day_match_unpartitioned_series_despite_gaps(spark):
    # Synthetic readings: dense and sparse days, and sensors with frequent missing values.
    rng = random.Random(3)
    daily_counts = enumerate([24, 1, 2, 20, 7, 13, 3, 24, 6])
    hours = sorted(
        24 * day + hour for day, n in daily_counts for hour in rng.sample(range(24), n)
    )
    times = [local_datetime("01-01 00:00") + timedelta(hours=hour) for hour in hours]
    fill_rates = dict(zip(faults.TYPICAL_STEP_SIZES, (1, 0.9, 0.7, 0.4, 0.1, 0)))
    series = {
        measure: {
            time: float(rng.randrange(9)) for time in times if rng.random() < fill_rate
        }
        for measure, fill_rate in fill_rates.items()
    }
    expected = set()
    for measure, values in series.items():
        lows = list(values.values())
        for i, time in enumerate(values):
            window = sorted(lows[max(i - 3, 0) : i + 4])
            expected.add(
                (measure, time, lows[i - 1] if i else None, window[len(window) // 2])
            )
    schema = "station string, local_time timestamp_ntz, " + ", ".join(
        f"{measure} double" for measure in fill_rates
    )
    rows = [
        ("KJAC", time, *(values.get(time) for values in series.values()))
        for time in times
    ]
    series_df = faults._build_series(make_df(spark, schema, rows), Scratch(spark))
    columns = ["measure", "local_time", "previous.low", "rolling_median"]
    assert collect_multiset(series_df, *columns) == dict.fromkeys(expected, 1)


def test_cancellation_model_job_count_is_bounded(spark, with_weather):
    assert (
        count_jobs(
            spark, lambda: flight_outcomes.predict_cancellation(with_weather, JUNE)
        )
        < 60
    )


@pytest.mark.parametrize("logistic", [True, False])
@pytest.mark.parametrize("penalty", linear.PENALTIES[-2:])
def test_newton_solver_matches_spark_ml(spark, monkeypatch, logistic, penalty):
    monkeypatch.setattr(linear, "PENALTIES", [penalty])
    numeric_feature = col("id") % 11 / 2
    bucket = (col("id") % 3).cast("int")
    label = pmod(xxhash64("id"), lit(20)) < 2 * numeric_feature + 3 * bucket
    train_df = spark.range(900, numPartitions=1).select(
        label.cast("double").alias("label"),
        struct(numeric_feature, lit(7.0)).alias("numbers"),
        struct(struct(bucket.alias("slot"), lit(1.0).alias("amount"))).alias("codes"),
        array_to_vector(
            array(numeric_feature, *((bucket == n).cast("int") for n in range(3)))
        ).alias("x"),
    )
    reg_param = sum(penalty.rates(900, train_df.agg(stddev_pop("label")).first()[0]))
    model = (LogisticRegression if logistic else LinearRegression)(
        featuresCol="x",
        regParam=reg_param,
        elasticNetParam=penalty.lasso_share,
        tol=1e-10,
    ).fit(train_df)
    expected = vector_to_array(col("probability"))[1] if logistic else col("prediction")
    predict = linear.fit_with_best_penalty(train_df, lit(True), logistic)
    scored_df = predict(model.transform(train_df).withColumn("expected", expected))
    assert (
        scored_df.agg(F.max(F.abs(col("prediction") - col("expected")))).first()[0]
        < 1e-4
    )


def test_arrival_model_job_count_is_bounded(spark, with_weather):
    assert (
        count_jobs(
            spark, lambda: flight_outcomes.predict_arrival_delay(with_weather, JUNE)
        )
        < 30
    )


def test_delay_model_job_count_is_bounded(spark, with_weather):
    assert (
        count_jobs(
            spark, lambda: flight_outcomes.predict_departure_delay(with_weather, JUNE)
        )
        < 60
    )


def test_each_solver_pass_reads_all_examples_in_few_blocks(spark, monkeypatch):
    pass_sizes = set()
    original_sum_up = linear._sum_up

    def sum_up_spy(blocks, weights, logistic):
        used, totals = original_sum_up(blocks, weights, logistic)
        # For least squares, the intercept's Hessian entry equals the number of examples.
        example_count = (
            totals[0].curvature[(totals[0].row == 0) & (totals[0].column == 0)].sum()
        )
        pass_sizes.add((blocks.count(), example_count))
        return used, totals

    monkeypatch.setattr(linear, "_sum_up", sum_up_spy)
    monkeypatch.setattr(linear, "BATCHES_AT_A_TIME", 1)
    numeric_feature = col("id") % 11 / 2
    bucket = (col("id") / 7000).cast("int")
    train_df = spark.range(30_000, numPartitions=1).select(
        (numeric_feature + bucket + col("id") % 2).alias("label"),
        struct(numeric_feature).alias("numbers"),
        struct(struct(bucket.alias("slot"), lit(1.0).alias("amount"))).alias("codes"),
        when(col("id") % 10 > 0, col("id") % 10 > 7).alias("is_recent"),
    )
    linear.fit_with_best_penalty(train_df, col("is_recent"), logistic=False)
    assert pass_sizes == {(3, 21_000), (3, 6_000), (9, 30_000)}


def test_precomputed_hash_buckets_match_per_row_feature_hasher(with_weather):
    num_buckets = linear.N_HASH_BUCKETS
    categorical_columns = list(flight_outcomes.CATEGORICAL_COLUMNS)
    null_carrier_df = with_weather.limit(3).withColumn(
        "carrier_code", lit(None).cast("string")
    )
    flights_df = with_weather.dropDuplicates(categorical_columns).unionByName(
        null_carrier_df
    )
    hasher = FeatureHasher(
        inputCols=categorical_columns, outputCol="expected", numFeatures=num_buckets
    )
    rows = hasher.transform(flight_outcomes._with_features(flights_df)).collect()
    assert len(rows) == flights_df.count()
    for row in rows:
        buckets, values = zip(*row.codes)
        assert (
            np.bincount(buckets, values, num_buckets) == row.expected.toArray()
        ).all()
