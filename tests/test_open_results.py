"""Check invariants and error bounds for jobs that have no exact reference SQL."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from rowferry.jobs import cleansing, consuming, publishing, sizing
from rowferry.jobs.shared_sql import ARRIVAL_ORDER, FIELDS_SQL, MESSAGES_CTES
from rowferry.jobs.snapshot import EMPLOYEES, table
from rowferry.operators import sketches
from rowferry.operators.amount_model import AmountModel
from rowferry.operators.key_filter import KeyBloomFilter
from rowferry.operators.records import filter_valid, validate_messages
from tests.odd_snapshot import write_snapshot
from tests.support import assert_rows, make_df, per_stage, run_sql, collect_tuples


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir.with_name("sf0.01")
    return write_snapshot(tmp_path_factory.mktemp("odd"))


def query(data_dir, statement):
    return collect_tuples(run_sql(f"WITH {MESSAGES_CTES} {statement}", data_dir))


def assert_near_quantile(value, sorted_values, quantile):
    low_rank = bisect_left(sorted_values, value)
    high_rank = bisect_right(sorted_values, value)
    count = len(sorted_values)
    assert low_rank < high_rank
    assert low_rank <= (quantile + 0.005) * count + 1
    assert high_rank >= (quantile - 0.005) * count - 1


def assert_heavy_hitters(estimates, counts):
    total = counts.total()
    assert {
        key for key, count in counts.items() if count >= total / 1000
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert abs(estimate - counts[key]) <= total / 2000 <= counts[key]


def test_state_growth_is_within_five_percent(spark, data_dir):
    scalar_id_sql = (
        "if(json_type(doc, '$.id') IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, id)"
    )
    ids = query(
        data_dir, f"SELECT appended_at::DATE, {scalar_id_sql} FROM message_texts"
    )
    daily_stats = collect_tuples(sizing.approx_dedup_state_growth(spark, str(data_dir)))
    assert {day: count for day, count, *_ in daily_stats} == Counter(
        day for day, _ in ids
    )
    for day, _, daily_distinct, cumulative_distinct in daily_stats:
        exact_ids = {key for date, key in ids if date == day}, {
            key for date, key in ids if date <= day
        }
        expected = [len(keys - {None}) for keys in exact_ids]
        assert [daily_distinct, cumulative_distinct] == pytest.approx(
            expected, rel=0.05
        )


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lag_sql = "epoch_us(appended_at) - epoch_us(changed_at)"
    statement = f"SELECT appended_at::DATE, list({lag_sql}) FROM judged WHERE changed_at IS NOT NULL"
    lags = {
        day: sorted(values)
        for day, values in query(data_dir, f"{statement} GROUP BY 1")
    }
    daily_stats = collect_tuples(sizing.approx_replication_lag(spark, str(data_dir)))
    assert sorted(day for day, *_ in daily_stats) == sorted(lags)
    for day, count, *estimates, max_lag in daily_stats:
        assert (count, max_lag, estimates) == (
            len(lags[day]),
            lags[day][-1],
            sorted(estimates),
        )
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_near_quantile(estimate, lags[day], quantile)


def test_hot_ids_and_scan_bounds_match_source_distribution(spark, data_dir):
    ids = sorted(
        key for (key,) in query(data_dir, "SELECT id FROM employee_data WHERE id = id")
    )
    assert_heavy_hitters(
        dict(collect_tuples(sizing.approx_hot_ids(spark, str(data_dir)))), Counter(ids)
    )
    bounds = sorted(collect_tuples(sizing.approx_scan_bounds(spark, str(data_dir))))
    assert [bound_no for bound_no, _ in bounds] == list(range(1, 16))
    for bound_no, bound in bounds:
        assert_near_quantile(bound, ids, bound_no / 16)


def test_sketches_meet_error_bounds_beyond_capacity(spark):
    # Generate groups of up to 600 rows, above and below the threshold, then IDs beyond double precision.
    row_id = F.col("id")
    key = F.when(row_id < 90_000, F.floor(F.sqrt(row_id))).otherwise(
        2**60 + 2 * row_id + 1
    )
    df = spark.range(400_000, numPartitions=5).select(
        key.alias("id"), (row_id % 2).alias("day")
    )
    ids = sorted(key for key, _ in collect_tuples(df))
    assert_heavy_hitters(
        dict(collect_tuples(sketches.find_heavy_hitters(df, "id", one_in=1000))),
        Counter(ids),
    )
    for bound_no, bound in collect_tuples(
        sketches.compute_scan_bounds(df, "id", ranges=16)
    ):
        assert_near_quantile(bound, ids, bound_no / 16)
    growth = collect_tuples(
        sketches.estimate_distinct_growth(df, "day", "id").drop("row_count")
    )
    assert max(growth)[-1] == pytest.approx(len(set(ids)), rel=0.05)
    duplicated_df = df.union(df).coalesce(1)
    assert_rows(
        sketches.estimate_distinct_growth(duplicated_df, "day", "id").drop("row_count"),
        growth,
    )


def test_bloom_filter_has_no_false_negatives(spark, data_dir):
    statement = (
        "SELECT id, id IN (SELECT id FROM emp_details) FROM employee_data WHERE id = id"
    )
    is_stored = dict(query(data_dir, statement))
    probe_results = collect_tuples(sizing.approx_known_id_filter(spark, str(data_dir)))
    assert sorted(key for key, _ in probe_results) == sorted(is_stored)
    assert all(maybe_stored for key, maybe_stored in probe_results if is_stored[key])
    new_id_results = [
        maybe_stored for key, maybe_stored in probe_results if not is_stored[key]
    ]
    assert sum(new_id_results) <= 0.02 * len(new_id_results) + 5


def test_full_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    count = 200_000
    KeyBloomFilter.build(spark.range(count), str(tmp_path), ["id"])
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*") if file.is_file())
        < 4 * count
    )
    reloaded_filter = KeyBloomFilter(spark, str(tmp_path), ["id"])
    positives_df = reloaded_filter.probe(spark.range(2 * count)).filter("maybe_stored")
    assert positives_df.filter(F.col("id") < count).count() == count
    assert positives_df.filter(F.col("id") >= count).count() < 0.02 * count


def test_salary_predictions_halve_baseline_error_on_holdout(spark, sample_dir):
    data_dir = sample_dir.with_name("sf0.01")
    result_df = cleansing.predict_missing_salary(spark, str(data_dir))
    rows = collect_tuples(result_df)
    source_columns = ", ".join(result_df.columns[:-1])
    source_rows = query(data_dir, f"SELECT {source_columns} FROM employee_data")
    assert Counter(row[:-1] for row in rows) == Counter(source_rows)
    assert all(0 < row[-1] < math.inf for row in rows)
    assert len({(*row[1:5], row[-1]) for row in rows}) == len(
        {row[1:5] for row in rows}
    )
    labeled = [
        (key, salary, pred)
        for key, *_, salary, pred in rows
        if key is not None and (salary or 0) > 0
    ]
    train_median = median(salary for key, salary, _ in labeled if key % 5)
    errors = [
        (abs(salary - pred), abs(salary - train_median))
        for key, salary, pred in labeled
        if key % 5 == 0
    ]
    model_error, baseline_error = map(median, zip(*errors, strict=True))
    assert model_error <= baseline_error / 2


def test_model_is_robust_to_outliers_and_duplicates(spark):
    levels = {"junior": 1.0, "senior": 2.0, "lead": 3.0}
    teams = {"red": 100, "blue": 170}
    clean_rows = [
        (team, f"{level} clerk", years, round(100 * base * factor * 1.02**years))
        for team, base in teams.items()
        for level, factor in levels.items()
        for years in range(30)
    ]
    outliers = [
        (*row[:3], amount)
        for row in clean_rows[::31]
        for amount in (2**63 - 1, 2**62, 0, -5)
    ]
    schema = "team string, title string, years bigint, amount bigint"
    train_df = make_df(
        spark, [*clean_rows, *outliers, *[("red", "lead clerk", 5, 1)] * 500], schema
    )
    model = AmountModel(
        train_df, "amount", categories=["team"], phrases=["title"], numbers=["years"]
    )
    for *_, amount, predicted in collect_tuples(
        model.predict(make_df(spark, clean_rows, schema), "predicted")
    ):
        assert predicted == pytest.approx(amount, rel=0.05)
    unseen_rows = [(None, None, None, None), ("green", "word " * 5000, -(2**63), None)]
    for *_, predicted in collect_tuples(
        model.predict(make_df(spark, unseen_rows, schema), "predicted")
    ):
        assert 5_000 < predicted < 100_000


def test_model_learns_high_cardinality_categories_and_long_titles(spark):
    levels = {"junior": 1, "senior": 2, "lead": 4}
    rows = [
        (
            f"team {team}",
            f"{'very ' * 11}{level} no-{team}-{n}",
            n,
            (1 + team % 50) * 1000 * factor,
        )
        for team in range(6000)
        for n, (level, factor) in enumerate([*levels.items()] * 2)
    ]
    employees_df = make_df(
        spark, rows, "team string, title string, n int, amount bigint"
    )
    model = AmountModel(
        employees_df.filter("n < 5"), "amount", categories=["team"], phrases=["title"]
    )
    metrics = model.evaluate(employees_df.filter("n = 5"))
    assert metrics.rows == 6000 and metrics.model < metrics.baseline / 5


def test_model_terms_are_not_collected_to_driver(spark):
    num_titles, words_per_title = 100, 1000
    rows = [
        (" ".join(f"w{n}-{i}" for i in range(words_per_title)), 1000 + n)
        for n in range(num_titles)
    ]
    employees_df = make_df(spark, rows, "title string, amount bigint")
    with per_stage(spark, "resultSize") as result_sizes:
        metrics = AmountModel(employees_df, "amount", phrases=["title"]).evaluate(
            employees_df
        )
    assert metrics.rows == num_titles and metrics.model < metrics.baseline / 5
    # Collecting even just the hashes would take eight bytes per term.
    assert max(result_sizes) < 8 * num_titles * words_per_title


def test_holdout_salaries_do_not_leak_into_training(spark, sample_dir, tmp_path):
    salary = F.when(F.col("id") % 5 == 0, 1).otherwise(F.col("salary"))
    modified_df = table(spark, str(sample_dir), "employee_data").withColumn(
        "salary", salary
    )
    modified_df.write.parquet(str(tmp_path / "employee_data.parquet"))
    before, after = (
        sorted(
            row[-1]
            for row in collect_tuples(
                cleansing.predict_missing_salary(spark, str(folder))
            )
        )
        for folder in (sample_dir, tmp_path)
    )
    assert after == pytest.approx(before)


def test_keyed_messages_preserve_rows_and_partition_by_key(spark, data_dir):
    def to_message(key, *values):
        *fields, changed_at = (
            None if value is None else str(value) for value in (key, *values)
        )
        return (
            fields[0],
            *fields,
            changed_at and values[-1].isoformat(" ", "microseconds"),
        )

    messages_df = publishing.topic_sink_keyed(spark, str(data_dir))
    source_rows = query(data_dir, f"SELECT {FIELDS_SQL} FROM employee_data")
    assert_rows(
        messages_df.drop("partition_no"), [to_message(*row) for row in source_rows]
    )
    partitions_by_key = defaultdict(set)
    for key, partition, *_ in collect_tuples(messages_df):
        partitions_by_key[key].add(partition)
    assert set().union(*partitions_by_key.values()) == {0, 1, 2, 3}
    assert all(
        len(partitions) == 1
        for key, partitions in partitions_by_key.items()
        if key is not None
    )


def test_strict_load_reports_first_invalid_message(spark, data_dir):
    statement = f"SELECT {ARRIVAL_ORDER} FROM judged WHERE reason IS NOT NULL"
    appended_at, partition, offset = min(query(data_dir, statement))
    expected_count = len(
        query(
            data_dir,
            f"SELECT id FROM first_messages WHERE appended_at < '{appended_at}'",
        )
    )
    result_df = consuming.messages_to_table_strict(
        spark, str(data_dir), restarts=[appended_at]
    )
    assert_rows(
        result_df, [("stopped", partition, offset, appended_at, expected_count)]
    )


def test_strict_load_finishes_when_all_messages_are_valid(spark, sample_dir, tmp_path):
    valid_df = filter_valid(
        validate_messages(table(spark, str(sample_dir), "topic_messages"), EMPLOYEES)
    )
    valid_df.drop("reason").write.parquet(str(tmp_path / "topic_messages.parquet"))
    [(expected_count,)] = query(sample_dir, "SELECT count(*) FROM first_messages")
    result_df = consuming.messages_to_table_strict(spark, str(tmp_path))
    assert_rows(result_df, [("finished", None, None, None, expected_count)])
