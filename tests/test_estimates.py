"""Test sketches against exact counts, models against held-out rows, and outlier scores against injected anomalies."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import pytest
from pyspark.sql.functions import desc

from portledger import tables
from portledger.analyses import estimates, faults, outliers, predictions
from portledger.operators.frequency_model import FrequencyModel
from portledger.plans.feeds import CIRCUIT_ROLES, CIRCUITS, FEEDS
from portledger.queries import common_sql
from portledger.queries import estimates as queries
from portledger.sources.parquet import read_table, read_tables
from tests.support import (
    assert_rows_equal,
    frame,
    january,
    read_records,
    run_sql,
    sample_dir,
    create_df,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return sample_dir("sf0.1") if request.param == "sample" else awkward_dir


def read_deliveries(data_dir):
    grouped = defaultdict(list)
    for feed in FEEDS:
        for row in read_records(data_dir, feed.table):
            grouped[feed, row["delivery_date"]].append(row)
    return grouped


def by_delivery(result_df):
    return {(row.table_name, row.delivery_date): row for row in result_df.collect()}


def test_approx_distinct_keys(spark, data_dir):
    deliveries = read_deliveries(data_dir)
    keys = {
        (feed, day): {
            (row[estimates.SKETCH_KEY_COLUMNS[feed]] or "").lower() for row in rows
        }
        - {""}
        for (feed, day), rows in deliveries.items()
    }
    actual = by_delivery(queries.approx_distinct_keys(spark, data_dir))
    assert len(actual) == len(deliveries)
    for (feed, day), rows in deliveries.items():
        week_keys = {
            key
            for days_ago in range(7)
            for key in keys.get((feed, day - timedelta(days_ago)), ())
        }
        row = actual[feed.name, day]
        assert row.feed_rows == len(rows)
        assert (row.keys_day, row.keys_week) == pytest.approx(
            (len(keys[feed, day]), len(week_keys)), rel=0.05, abs=2
        )


def test_stored_sketches_merge_and_ignore_duplicates_and_row_order(spark, warehouse):
    def store_and_estimate(df):
        sketches = estimates.store_key_sketches(warehouse, {CIRCUITS: df})
        return sorted(
            estimates.estimate_distinct_keys(sketches)
            .select("delivery_date", "keys_day", "keys_week")
            .collect()
        )

    def make_circuits(day, start_id):
        ids_df = spark.range(start_id, start_id + 60_000, 1, 1)
        return ids_df.selectExpr(
            f"DATE '{day}' AS delivery_date", "string(id) AS primary_no"
        )

    store_and_estimate(make_circuits(january(1), 0))
    second_day_df = make_circuits(january(2), 30_000)
    initial_estimates = store_and_estimate(second_day_df)
    assert initial_estimates[1][1:] == pytest.approx((60_000, 90_000), rel=0.05)
    assert (
        store_and_estimate(second_day_df.union(second_day_df).repartition(7))
        == initial_estimates
    )


def test_approx_feed_lateness(spark, data_dir):
    actual = by_delivery(queries.approx_feed_lateness(spark, data_dir))
    for (feed, day), rows in read_deliveries(data_dir).items():
        delivered_at = datetime.combine(day, time())
        lags = sorted(
            (delivered_at - row["updated"]).total_seconds()
            for row in rows
            if row["updated"]
        )
        row = actual.pop((feed.name, day))
        assert row.timed_rows == len(lags)
        assert row.expired_rows == sum(
            lag > feed.retention_days * 86_400 for lag in lags
        )
        for name, quantile in estimates.LAG_QUANTILES.items():
            min_rank = bisect_left(lags, row[name]) + 1
            max_rank = bisect_right(lags, row[name])
            tolerance = 0.005 * len(lags) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(lags) <= max_rank + tolerance
            )
    assert not actual


def assert_hot_devices(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {row.total_rows for row in actual} == {total}
    assert {name for name, count in exact_counts.items() if count >= total / 1000} <= {
        row.device for row in actual
    }
    for row in actual:
        assert (
            exact_counts[row.device]
            >= total / 2000
            >= abs(row.estimated_rows - exact_counts[row.device])
        )


def test_approx_hot_devices(spark, data_dir):
    counts = Counter(
        row["ne_id"].lower()
        for row in read_records(data_dir, tables.CORE_FEED)
        if row["ne_id"]
    )
    assert_hot_devices(queries.approx_hot_devices(spark, data_dir).collect(), counts)


def test_hot_devices_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 3 = 0 THEN 'hub' WHEN id % 1000 < 40 THEN 'warm' || id % 3000 % 26 ELSE 'cold' || id END"
    cores = spark.range(0, 600_000, 1, 5).selectExpr(f"{name_expr} AS ne_id")
    counts = Counter(cores.toArrow()["ne_id"].to_pylist())
    assert_hot_devices(estimates.find_hot_devices(cores).collect(), counts)


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark, data_dir):
    circuits, devices = read_tables(
        spark, data_dir, tables.CIRCUIT_MASTER, tables.DEVICE_MASTER
    )
    codes = dict(
        run_sql(
            data_dir,
            f"SELECT red_id, remark_code FROM {common_sql.circuits_with_fault_codes()}",
        )[1]
    )
    populations = Counter(codes.values())
    sample = faults.sample_circuits_per_fault(circuits, devices).collect()

    assert all(
        (code, size) == (codes[circuit], populations[code])
        for circuit, code, size in sample
    )
    assert Counter(row.remark_code for row in set(sample)) == {
        code: min(size, 50) for code, size in populations.items()
    }
    assert_rows_equal(
        faults.sample_circuits_per_fault(
            circuits.orderBy(desc("red_id")).repartition(5), devices
        ),
        sample,
    )
    assert set(
        faults.sample_circuits_per_fault(circuits, devices, seed=1).collect()
    ) != set(sample)


def check_predictions(predicted, rows, get_label, label_column, get_context):
    """Check which rows are predicted, and return the accuracy of the model and of a per-context majority-class baseline."""
    latest_date = max(row["delivery_date"] for row in rows)
    test_rows = [
        row for row in rows if get_label(row) and row["delivery_date"] == latest_date
    ]
    train_counts = defaultdict(Counter)
    for row in rows:
        if get_label(row) and row["delivery_date"] < latest_date:
            train_counts[get_context(row)][get_label(row)] += 1
    baseline_labels = {
        context: min(counts, key=lambda label: (-counts[label], label))
        for context, counts in train_counts.items()
    }

    expected = [(row["arrival_seq"], "test") for row in test_rows]
    expected += [
        (row["arrival_seq"], "missing") for row in rows if not row[label_column]
    ]
    assert_rows_equal([row[:2] for row in predicted], expected)
    assert all(
        any(row[2] in counts for counts in train_counts.values())
        and 0 <= row.confidence <= 1
        for row in predicted
    )
    predicted_labels = {row.arrival_seq: row[2] for row in predicted}
    return (
        sum(predicted_labels[row["arrival_seq"]] == get_label(row) for row in test_rows)
        / len(test_rows),
        sum(
            baseline_labels.get(get_context(row)) == get_label(row) for row in test_rows
        )
        / len(test_rows),
    )


def test_predict_roles(spark, warehouse, data_dir, awkward_dir):
    accuracy, baseline_accuracy = check_predictions(
        predictions.predict_roles(
            warehouse, read_table(spark, data_dir, tables.CIRCUIT_FEED)
        ).collect(),
        read_records(data_dir, tables.CIRCUIT_FEED),
        lambda row: row["role"]
        and row["role"].upper() in CIRCUIT_ROLES
        and row["role"].upper(),
        "role",
        lambda row: (row["product"], row["upe_port"]),
    )
    assert warehouse.read(predictions.MODEL_SCORES).first().accuracy == pytest.approx(
        accuracy
    )
    # The tables in awkward_dir are random, so the model is not expected to beat the baseline on them.
    assert data_dir == awkward_dir or accuracy > baseline_accuracy + 0.03


def test_predict_service_levels(spark, warehouse, data_dir, awkward_dir):
    inputs = read_tables(spark, data_dir, tables.CUSTOMER_FEED, tables.CIRCUIT_MASTER)
    accuracy, baseline_accuracy = check_predictions(
        predictions.predict_service_levels(warehouse, *inputs).collect(),
        read_records(data_dir, tables.CUSTOMER_FEED),
        lambda row: row["commercial_slg"] and row["commercial_slg"].lower(),
        "commercial_slg",
        lambda row: row["product"],
    )
    assert warehouse.read(predictions.MODEL_SCORES).first().accuracy == pytest.approx(
        accuracy
    )
    assert data_dir == awkward_dir or accuracy > baseline_accuracy + 0.1


def test_predict_roles_has_no_label_leakage(spark, warehouse):
    circuit = {"primary_no": "LN1", "product": "Link", "upe_port": "1"}
    latest_rows = [circuit | {"role": role} for role in ("ACTIVE", "PASSIVE", "")] + [
        {"role": None}
    ]
    untrained_predictions = predictions.predict_roles(
        warehouse, create_df(spark, tables.CIRCUIT_FEED, latest_rows)
    )
    assert {row[2:] for row in untrained_predictions.collect()} == {("PRIMARY", 0.25)}

    feed_df = create_df(
        spark,
        tables.CIRCUIT_FEED,
        [*latest_rows, circuit | {"role": "secondary", "delivery_date": january(1)}],
    )
    assert {
        row[2:] for row in predictions.predict_roles(warehouse, feed_df).collect()
    } == {("SECONDARY", 1.0)}


def test_injected_anomalies_rank_as_top_outliers(spark):
    device_specs = {f"small-{n}": ("S", 5 + n % 4, 2, "Used") for n in range(30)}
    device_specs |= {f"large-{n}": ("L", 50 + n, 2, "Used") for n in range(12)}
    device_specs |= {
        "overfull": ("s", 60, 2, "Used"),
        "uncabled": ("L", 55, 0, "Used"),
        "broken": ("S", 6, 2, "Faulty"),
    }
    device_specs |= {"modelless": (None, 7, 2, "Used")}
    devices = [{"epe_name": None}]
    circuits = [{"epe_name": "stranger"}]
    cores = []
    for name, (model, circuit_count, cores_per_circuit, status) in device_specs.items():
        devices.append({"epe_name": name.upper(), "model_eq": model})
        circuits += [
            dict(
                zip(tables.CIRCUIT_PORT_KEY, [name, "1", "1", "1"]),
                role="PRIMARY",
                bandwidth="2M",
            )
        ] * circuit_count
        cores += (
            [dict(zip(tables.CORE_PORT_KEY, [name, "1", "1", "1"]), core_status=status)]
            * circuit_count
            * cores_per_circuit
        )
    masters = {
        tables.DEVICE_MASTER: devices,
        tables.CIRCUIT_MASTER: circuits,
        tables.CORE_MASTER: cores,
    }

    ranked = sorted(
        outliers.rank_outlier_devices(
            *[create_df(spark, *master) for master in masters.items()]
        ).collect()
    )
    assert sorted(row.device for row in ranked) == sorted(device_specs)
    assert all(
        row.place == 1 + sum(other.score > row.score for other in ranked)
        for row in ranked
    )
    assert {row.device: row.main_trait for row in ranked[:3]} == {
        "overfull": "circuit_count",
        "uncabled": "cores_per_circuit",
        "broken": "faulty_cores",
    }
    assert ranked[2].score > 3 * ranked[3].score


def test_outlier_scores_change_smoothly_with_peer_count(spark):
    devices = [
        {"epe_name": f"idle-{number}", "model_eq": "idle"} for number in range(200)
    ]
    circuits = []
    for peer_count in range(8, 12):
        devices += [
            {"epe_name": f"{peer_count}-{number}", "model_eq": str(peer_count)}
            for number in range(peer_count)
        ]
        circuits += devices[-peer_count:] * 20
    masters = {
        tables.DEVICE_MASTER: devices,
        tables.CIRCUIT_MASTER: circuits,
        tables.CORE_MASTER: [],
    }
    scored_df = outliers.score_devices(
        *[create_df(spark, *master) for master in masters.items()]
    )
    scores = {row.peers: row.score for row in scored_df.collect()}
    assert all(
        0.85 * scores[peer_count] < scores[peer_count + 1] < scores[peer_count]
        for peer_count in (8, 9, 10)
    )


def test_smoothing_can_predict_label_that_is_rare_in_every_context(spark):
    """Twenty labels outrank the expected label within the product and twenty others overall, but none does both."""
    rows = [("p", f"local {n}") for n in range(20)] * 3 + [
        ("q", f"global {n}") for n in range(20)
    ] * 10
    rows += [("p", "both")] * 2 + [("q", "both")] * 7
    global_counts = Counter(label for _, label in rows)
    product_counts = Counter(label for product, label in rows if product == "p")
    probabilities = {
        label: (product_counts[label] + 100 * global_counts[label] / len(rows))
        / (product_counts.total() + 100)
        for label in global_counts
    }
    model = FrequencyModel([["product"]], smoothing=100)
    fitted = model.fit(frame(spark, "product, label", rows), "label")
    predicted = model.predict(fitted, frame(spark, "product", [("P",)]))
    assert_rows_equal(
        predicted, [("P", "both", round(max(probabilities.values()), 12))]
    )
