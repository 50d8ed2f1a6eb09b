"""Test approximations against exact results and models against held-out outcomes."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitetally.ledgers import (
    ACCRUALS,
    ALL_LEDGERS,
    CONTRACTS,
    INVOICES,
    ORDERS,
    PROJECTS,
    Ledgers,
)
from sitetally.operators.models import queries, sketches
from sitetally.operators.models.anomalies import invoice_anomaly_scores
from sitetally.operators.models.completion import cost_at_completion
from sitetally.operators.models.late_payment import score_late_payment
from sitetally.operators.models.line_overrun import score_line_overrun
from sitetally.operators.models.segments import _refine_centroids, risk_segments
from sitetally.operators.views.cost import forecast_summary
from sitetally.settings import JUNE_CLOSE
from sitetally.sources.tables import read_staged_ledgers
from tests.builders import make_df, ledgers
from tests.compare import collect_multiset, collect_by_key

NEW_YEAR = date(2024, 1, 1)


@pytest.fixture
def sample(spark, data_dir):
    return read_staged_ledgers(spark, data_dir)


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def replace_ledgers(tables, overrides):
    return Ledgers.of({spec: tables[spec] for spec in ALL_LEDGERS} | overrides)


def area_under_roc(labels_and_scores):
    positive_scores, negative_scores = (
        np.array([score for label, score in labels_and_scores if label is target_label])
        for target_label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_delay_quantile_rank_error_is_within_one_percent(spark, any_dir):
    delays = defaultdict(list)
    for row in read_staged_ledgers(spark, any_dir).invoices.collect():
        if row.payment_status == "Paid" and row.payment_date and row.due_date:
            delays[row.vendor_id].append((row.payment_date - row.due_date).days)
    estimates = collect_by_key(
        queries.approx_payment_delay_quantiles(spark, any_dir), "vendor_id"
    )
    assert estimates.keys() == delays.keys()
    for vendor_id, (_, count, *quantiles) in estimates.items():
        values = sorted(delays[vendor_id])
        assert count == len(values) and set(quantiles) <= set(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(values, estimate) <= (probability + 0.01) * count
            assert bisect_right(values, estimate) >= (probability - 0.01) * count - 1


def test_approx_active_counts_are_close_to_exact_counts(spark, any_dir):
    rows_by_period = defaultdict(list, {("total", None): []})
    for row in (
        read_staged_ledgers(spark, any_dir)
        .invoices.dropna(subset="invoice_date")
        .collect()
    ):
        month = row.invoice_date.replace(day=1)
        for period in (
            ("month", month),
            ("year", month.replace(month=1)),
            ("total", None),
        ):
            rows_by_period[period].append(row)
    estimates = collect_by_key(
        queries.approx_active_counts(spark, any_dir), "level", "period_start"
    )
    assert estimates.keys() == rows_by_period.keys()
    for period, rows in rows_by_period.items():
        assert estimates[period].invoice_count == len(rows)
        for name, estimate in zip(
            ("vendor_id", "po_number", "project_id"), estimates[period][3:]
        ):
            assert estimate == pytest.approx(
                len({row[name] for row in rows} - {None}), rel=0.04
            )


def test_active_counts_ignore_duplicates_and_row_order(sample):
    duplicated_df = sample.invoices.union(sample.invoices).repartition(7)
    estimates = [sketches.active_counts(df) for df in (sample.invoices, duplicated_df)]
    assert collect_multiset(estimates[0].drop("invoice_count")) == collect_multiset(
        estimates[1].drop("invoice_count")
    )


def test_late_payment_model_meets_auc_threshold_without_leakage(sample):
    scores, reported_auc = score_late_payment(sample.invoices, NEW_YEAR)
    is_holdout = F.col("due_date") >= NEW_YEAR
    assert scores.count() == sample.invoices.filter(is_holdout).count()
    actual_auc = area_under_roc(
        scores.select("paid_late", "late_probability").collect()
    )
    assert actual_auc > 0.75 and reported_auc == pytest.approx(actual_auc, abs=0.005)

    masked_cols = {
        name: F.when(~is_holdout, F.col(name))
        for name in ("payment_status", "payment_date")
    }
    masked_scores, masked_auc = score_late_payment(
        sample.invoices.withColumns(masked_cols), NEW_YEAR
    )
    assert masked_auc is None
    original_probs, masked_probs = (
        sorted(row[-1] for row in df.collect()) for df in (scores, masked_scores)
    )
    assert masked_probs == pytest.approx(original_probs)


def test_single_class_training_data_yields_constant_probability(spark):
    records = "I1,,,,1,5,,Paid,2023-03-01,2023-01-01\n,,,,1,,,,,2024-02-01\n,,,,2,,,,,2024-02-01"
    scores, _ = score_late_payment(make_df(spark, INVOICES, records), NEW_YEAR)
    assert collect_multiset(scores.select("late_probability")) == {(2 / 3,): 2}


def test_line_overrun_model_meets_auc_threshold_without_leakage(sample):
    scores, reported_auc = score_line_overrun(sample)
    actual_auc = area_under_roc(
        scores.select("overruns", "overrun_probability").collect()
    )
    assert actual_auc > 0.6 and reported_auc == pytest.approx(actual_auc, abs=0.005)

    completed_projects = sample.projects.filter("status = 'Completed'")
    accruals = sample.accruals.join(completed_projects, "project_id", "left_semi")
    masked_scores, _ = score_line_overrun(replace_ledgers(sample, {ACCRUALS: accruals}))
    original_probs, masked_probs = (
        {row[:2]: row[3] for row in df.collect()} for df in (scores, masked_scores)
    )
    assert masked_probs == pytest.approx(original_probs)


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query, score",
    [
        (queries.late_payment_model, "late_probability"),
        (queries.line_overrun_model, "overrun_probability"),
        (queries.invoice_anomaly_scores, "anomaly_score"),
    ],
)
def test_scores_are_between_0_and_1_on_edge_case_inputs(
    spark, request, folder, query, score
):
    rows = query(spark, request.getfixturevalue(folder)).collect()
    assert bool(rows) == (folder == "odd_dir")
    assert all(0 <= row[score] <= 1 for row in rows)


def assert_well_segmented(rows):
    features = np.array([[float(value) for value in row[1:4]] for row in rows])
    stddev = features.std(axis=0)
    points = (features - features.mean(axis=0)) / np.where(stddev > 0, stddev, 1)
    labels = np.array([row.segment for row in rows])
    k = min(4, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(1, k + 1))

    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, k + 1)]
    )
    assert (np.diff(centroids[:, 0]) >= -1e-12).all()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(rows)), labels - 1]
    assert (squared_errors <= squared_distances.min(axis=1) + 1e-9).all()
    assert squared_errors.sum() <= 0.75 * (points**2).sum()


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_segments_are_compact_and_numbered_by_variance(spark, request, folder):
    segments_df = queries.project_risk_segments(spark, request.getfixturevalue(folder))
    assert_well_segmented(segments_df.collect())


@pytest.mark.parametrize(
    "variances", [[7], [7] * 9, [1, 1, 2, 3], [0] * 500 + [1, 2, 10**6]]
)
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, variances):
    columns = "project_id variance_pct revised_budget_cr projected_cash_need_cr overdue_unpaid_cr"
    rows = [(f"P{i}", variance, 10, 5, 0) for i, variance in enumerate(variances)]
    assert_well_segmented(
        risk_segments(spark.createDataFrame(rows, columns.split())).collect()
    )


def test_centroids_converge_beyond_initial_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr("sitetally.operators.models.segments._FIRST_STEPS", 2)
    points_df = spark.range(60, numPartitions=1).selectExpr(
        "array(double(id), 0D, 0D) AS point"
    )
    centroids = sorted(
        centroid[0]
        for centroid in _refine_centroids(points_df, [[x, 0, 0] for x in range(3)], 3)
    )
    points = np.arange(60)
    previous = None
    expected = np.arange(3.0)
    iterations = 0
    while not np.array_equal(expected, previous):
        previous = expected
        labels = np.abs(points[:, None] - expected).argmin(axis=1)
        expected = np.bincount(labels, points) / np.bincount(labels)
        iterations = iterations + 1
    assert iterations > 8 and centroids == pytest.approx(expected)


def test_classifier_raises_when_not_converged(sample, monkeypatch):
    monkeypatch.setattr("sitetally.operators.models.classifier._MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        score_late_payment(sample.invoices, NEW_YEAR)


def test_empty_input_yields_no_segments(spark, empty_dir):
    assert queries.project_risk_segments(spark, empty_dir).count() == 0


def test_active_projects_have_ordered_prediction_intervals_floored_at_commitments(
    spark, any_dir
):
    forecasts = collect_by_key(
        queries.cost_at_completion_forecast(spark, any_dir), "project_id"
    )
    assert forecasts.keys() == {
        project.project_id
        for project in read_staged_ledgers(spark, any_dir).projects.collect()
        if (project.status or "").strip().lower() not in ("planned", "completed")
    }
    for row in forecasts.values():
        assert max(row.invoiced_cr, row.forecast_cost_cr) <= row.final_cost_low_cr
        assert row.final_cost_low_cr <= row.final_cost_cr <= row.final_cost_high_cr


def forecast_from_midway(spark, tables, holdout_df):
    """Forecast the final cost of each held-out completed project as of its median invoice date."""
    median_date = F.date_from_unix_date(
        F.median(F.unix_date("invoice_date")).cast("int")
    )
    cutoffs = (
        tables.invoices.join(holdout_df, "project_id")
        .groupBy("project_id")
        .agg(median_date)
    )
    cutoffs = spark.createDataFrame(cutoffs.collect(), "project_id string, cutoff date")

    def filter_to_cutoff(spec, date_col):
        joined_df = tables[spec].join(cutoffs, "project_id", "left")
        return joined_df.filter(f"cutoff IS NULL OR {date_col} <= cutoff").drop(
            "cutoff"
        )

    status = F.expr("if(cutoff IS NULL, status, 'Wound back')")
    as_of_tables = {
        PROJECTS: tables.projects.join(cutoffs, "project_id", "left").withColumn(
            "status", status
        ),
        CONTRACTS: filter_to_cutoff(CONTRACTS, "contract_start_date"),
        ORDERS: filter_to_cutoff(ORDERS, "po_date"),
        INVOICES: filter_to_cutoff(INVOICES, "invoice_date"),
        ACCRUALS: filter_to_cutoff(ACCRUALS, "accrual_month"),
    }
    forecasts = cost_at_completion(replace_ledgers(tables, as_of_tables), JUNE_CLOSE)
    return forecasts.filter("status = 'Wound back' AND revised_budget_cr > 0").collect()


def test_final_cost_backtest_outperforms_budget_and_ledger_baselines(spark, data_root):
    tables = read_staged_ledgers(spark, str(data_root / "sf0.1"))
    completed_projects = tables.projects.filter("status = 'Completed'")
    folds = [
        completed_projects.filter(f"pmod(hash(project_id), 2) = {fold}")
        for fold in range(2)
    ]
    rows = [
        row
        for holdout_df in folds
        for row in forecast_from_midway(spark, tables, holdout_df)
    ]
    actuals = {
        row[0]: row.forecast_cost_cr
        for row in forecast_summary(tables, JUNE_CLOSE).collect()
    }

    def normalized_mae(column):
        return np.mean(
            [abs(row[column] - actuals[row[0]]) / row.revised_budget_cr for row in rows]
        )

    in_interval = [
        row.final_cost_low_cr <= actuals[row[0]] <= row.final_cost_high_cr
        for row in rows
    ]
    assert len(rows) > 500
    best_baseline = min(
        normalized_mae("revised_budget_cr"), normalized_mae("forecast_cost_cr")
    )
    assert normalized_mae("final_cost_cr") < best_baseline * 4 / 5
    assert 0.7 < np.mean(in_interval) < 0.9


def test_injected_anomalies_are_detected_with_expected_reason(spark):
    base_invoice = {
        "po_number": "PO1",
        "project_id": "P1",
        "cost_code": "A",
        "vendor_id": 1,
        "invoice_amount": 1000,
        "invoice_date": "2024-03-01",
        "due_date": "2024-03-31",
    }
    anomalies = {
        "large_for_vendor": {"invoice_amount": 90_000},
        "before_order": {"invoice_date": "2023-11-01", "due_date": "2023-12-01"},
        "paid_before_invoiced": {"payment_date": "2024-02-01"},
        "off_contract_terms": {"due_date": "2024-12-31"},
        "no_order": {"po_number": "NO-PO"},
        "other_vendor_than_order": {"vendor_id": 2},
        "other_project_than_order": {"project_id": "P2"},
    }
    rows = [
        base_invoice | {"invoice_number": f"I{n}", "invoice_amount": 900 + 7 * n}
        for n in range(30)
    ]
    rows += [
        base_invoice | overrides | {"invoice_number": reason}
        for reason, overrides in anomalies.items()
    ]
    tables = ledgers(
        spark,
        vendor_contracts=[{"contract_id": "C1", "payment_terms_days": 30}],
        purchase_orders="PO1,C1,P1,A,1,100000,2024-01-01,Open,2024-06-01",
        vendor_invoices=rows,
    )
    scores = collect_by_key(invoice_anomaly_scores(tables), "invoice_number")
    assert len(scores) == len(rows)
    for invoice_number, row in scores.items():
        if invoice_number in anomalies:
            assert row.main_reason == invoice_number and row.anomaly_score >= 0.5
        else:
            assert (row.main_reason, row.anomaly_score) == (None, 0)


def test_vendor_history_weight_increases_with_invoice_count(spark):
    rows = [{"vendor_id": 100 + n % 20, "invoice_amount": 1000} for n in range(400)]
    rows += [
        {"vendor_id": n, "invoice_amount": 10**6}
        for n in range(1, 10)
        for _ in range(n)
    ]
    scores = invoice_anomaly_scores(ledgers(spark, vendor_invoices=rows)).filter(
        "vendor_id < 100"
    )
    scores_by_count = [
        score
        for _, score in sorted(
            set(collect_multiset(scores.select("vendor_id", "amount_score")))
        )
    ]
    assert all(0 < decrease < 0.1 for decrease in -np.diff(scores_by_count))
