"""Test that streaming jobs match batch results regardless of how rows arrive or jobs restart."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sitetally.ledgers import INVOICES, BUDGET_LINE_KEY, ORDERS
from sitetally.operators.joins import narrowed
from sitetally.operators.rules.commercial import (
    invoice_before_po_date,
    po_over_invoiced,
)
from sitetally.operators.views.totals import invoice_totals
from sitetally.settings import JUNE_CLOSE
from sitetally.sources.tables import read_staged_ledgers
from sitetally.streaming.alerts import EarlyInvoiceAlerts, OverInvoicedAlerts
from sitetally.streaming.feeds import read_file_stream, read_table_stream
from sitetally.streaming.invoices import InvoiceDedup, InvoiceTotals, MonthlySpend
from sitetally.streaming.jobs import RESULT_TABLE
from sitetally.streaming.load import InvoiceLoad
from tests.builders import (
    make_arrow_table,
    make_df,
    make_csv_header,
    ledgers,
    generate_edge_case_rows,
)
from tests.compare import collect_as_text, collect_multiset


class LandingDirectory:
    def __init__(self, spark, folder, spec):
        Path(folder).mkdir()
        self.folder = folder
        self.spec = spec
        self.deliveries = 0
        self.feed = read_table_stream(spark, str(folder), spec, files_per_batch=1)

    def deliver(self, rows):
        self.deliveries += 1
        temp_file = self.folder / ".arriving"
        pq.write_table(make_arrow_table(self.spec, rows), temp_file)
        temp_file.rename(self.folder / f"{self.deliveries}.parquet")


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", "2")


@pytest.fixture
def invoices(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "invoices", INVOICES)


@pytest.fixture
def orders(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "orders", ORDERS)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def compute_monthly_spend(tables):
    return (
        tables.invoices.join(tables.budget, BUDGET_LINE_KEY, "left")
        .filter("invoice_date IS NOT NULL")
        .groupBy("project_id", "cost_category", F.trunc("invoice_date", "month"))
        .agg(F.count("*"), F.expr("ifnull(sum(invoice_amount), 0)"))
    )


def crash(snapshot):
    raise RuntimeError("stopped between storing a batch and recording it")


@pytest.mark.parametrize(
    "name", ["totals", "monthly", "dedup", "over_invoiced", "early"]
)
def test_stream_matches_batch_after_restarts_replays_and_compaction(
    spark, invoices, orders, folder, name
):
    rows = generate_edge_case_rows(3)
    tables = ledgers(spark, **rows)
    make_job, expected = {
        "totals": (
            lambda: InvoiceTotals(invoices.feed, folder),
            invoice_totals(tables.invoices),
        ),
        "monthly": (
            lambda: MonthlySpend(invoices.feed, tables.budget, folder),
            compute_monthly_spend(tables),
        ),
        "dedup": (
            lambda: InvoiceDedup(invoices.feed, folder),
            tables.invoices.distinct(),
        ),
        "over_invoiced": (
            lambda: OverInvoicedAlerts(invoices.feed, tables.orders, folder),
            po_over_invoiced(JUNE_CLOSE).violations(tables, JUNE_CLOSE),
        ),
        "early": (
            lambda: EarlyInvoiceAlerts(invoices.feed, orders.feed, folder),
            invoice_before_po_date(JUNE_CLOSE).violations(tables, JUNE_CLOSE),
        ),
    }[name]
    assert make_job().result().count() == 0

    for batch_index in range(4):
        invoices.deliver(rows[INVOICES.name][batch_index::4])
        orders.deliver(rows[ORDERS.name][batch_index::4])
        job = make_job()
        job.max_parts = 3
        if batch_index in (0, 2):
            job.warehouse.on_commit(crash)
            with pytest.raises(StreamingQueryException):
                job.catch_up()
        else:
            job.catch_up()

    assert expected.count() > 0
    assert collect_multiset(make_job().result()) == collect_multiset(expected)


def test_result_parts_are_compacted(invoices, folder):
    job = InvoiceTotals(invoices.feed, folder)
    job.max_parts = 3
    for _ in range(4):
        invoices.deliver("I1,,P1,A,1,5")
    job.catch_up()
    assert len(job.warehouse.snapshot().tables[RESULT_TABLE].parts) == 2
    assert collect_as_text(job.result()) == ["P1 A 4 20.00 0.00 0.00"]


def test_running_job_creates_updates_and_retracts_alert(spark, invoices, folder):
    job = OverInvoicedAlerts(
        invoices.feed, make_df(spark, ORDERS, "PO1,,P1,A,1,10000000"), folder
    )
    query = job.start(every="100 milliseconds")
    try:
        for amount_cr, expected_excess in (
            (1, []),
            (1, [1]),
            (2, [3]),
            (-3, []),
            (1, [1]),
        ):
            invoices.deliver(f",PO1,,,,{amount_cr}0000000")
            query.processAllAvailable()
            assert [
                row.over_invoiced_by_cr for row in job.result().collect()
            ] == expected_excess
    finally:
        query.stop()


def test_small_batch_prefilters_orders_by_join_key(
    spark, data_dir, invoices, folder, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    row_counts = []

    def prefilter_spy(*args):
        filtered_df = narrowed(*args)
        row_counts.append(filtered_df.count())
        return filtered_df

    monkeypatch.setattr("sitetally.streaming.alerts.narrowed", prefilter_spy)
    orders_df = read_staged_ledgers(spark, data_dir).orders
    order = orders_df.filter("po_amount > 0").first()
    invoices.deliver(
        [{"po_number": order.po_number, "invoice_amount": order.po_amount + 1}]
    )
    job = OverInvoicedAlerts(invoices.feed, orders_df, folder)
    job.catch_up()
    assert row_counts == [1]
    assert [row.po_number for row in job.result().collect()] == [order.po_number]


def test_records_are_deduplicated_across_restarts(invoices, folder):
    for records in ("I1,,,,1,5,1999-01-01\n,\n,", "I1,,,,1,5,1999-01-01\nI1,,,,1,6\n,"):
        invoices.deliver(records)
        job = InvoiceDedup(invoices.feed, folder)
        job.catch_up()
    assert job.result().count() == 3


def test_file_with_old_modification_time_is_processed(invoices, folder):
    job = InvoiceTotals(invoices.feed, folder)
    invoices.deliver("I1,,P1,A,1,5")
    job.catch_up()
    invoices.deliver("I2,,P1,A,1,7")
    os.utime(invoices.folder / "2.parquet", (1e9, 1e9))
    job.catch_up()
    assert collect_as_text(job.result()) == ["P1 A 2 12.00 0.00 0.00"]


def test_csv_records_are_cleansed_and_loaded_exactly_once(spark, tmp_path, folder):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    # The whitespace padding and unparseable values are synthetic test data.
    records = ' I1 ,,,001,7.0,1e2,3/5/2024,"Paid\nlate",NA,soon\n,,,,,,,,,\n'
    for name in ("a", "b"):
        (landing_dir / f"{name}.csv").write_text(make_csv_header(INVOICES) + records)
        job = InvoiceLoad(read_file_stream(spark, str(landing_dir)), folder)
        job.catch_up()
    job.catch_up()
    assert sorted(collect_as_text(job.result())) == [
        *["I1 None None 001 7 100.00 2024-03-05 Paid\nlate None None"] * 2,
        *[" ".join(["None"] * 10)] * 2,
    ]


def test_csv_columns_resolve_by_name_and_malformed_input_is_quarantined(
    spark, tmp_path, folder, monkeypatch
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    reversed_header = ",".join(
        name for name in reversed(INVOICES.columns) if name != "payment_date"
    )
    # The invalid header and the record with an extra field are synthetic test data.
    (landing_dir / "a [1].csv").write_text(
        f"{reversed_header}\r\n2024-04-01,,,5,,,,,I1\r\n,,,1,200,,,,,I2\r\n"
    )
    (landing_dir / "b.csv").write_text(
        make_csv_header(INVOICES).replace("due_date", "Due") + "I3\n"
    )
    load_batch = InvoiceLoad._load_batch
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            InvoiceLoad, "_load_batch", lambda *args: crash(load_batch(*args))
        )
        InvoiceLoad(read_file_stream(spark, str(landing_dir)), folder).catch_up()

    (landing_dir / "c.csv").write_text(make_csv_header(INVOICES) + "I4,,,,,6\n")
    job = InvoiceLoad(read_file_stream(spark, str(landing_dir)), folder)
    job.catch_up()
    assert collect_multiset(job.result()) == collect_multiset(
        make_df(spark, INVOICES, "I1,,,,,5,,,,2024-04-01\nI4,,,,,6")
    )
    assert job.refused_files().collect() == [
        (
            f"file:{landing_dir}/b.csv",
            "missing columns ['due_date'] and unknown columns ['Due']",
        )
    ]
    assert collect_as_text(job.refused_records()) == [",,,1,200,,,,,I2"]


def test_compaction_keeps_part_count_low_across_batches(invoices, folder):
    job = InvoiceDedup(invoices.feed, folder)
    part_counts = []
    job.max_parts, job.state_partitions = 2, 1
    job.warehouse.on_commit(
        lambda snapshot: part_counts.append(len(snapshot.tables[RESULT_TABLE].parts))
    )
    for i in range(8):
        invoices.deliver(f"I{i}\nI0")
    job.catch_up()
    assert part_counts == [1, 1, 2, 1, 2, 2, 3, 1] and job.result().count() == 8


def test_small_batch_does_not_scan_full_order_state(invoices, orders, folder):
    job = EarlyInvoiceAlerts(invoices.feed, orders.feed, folder)
    job.state_partitions = 1
    orders.deliver(
        [{"po_number": f"PO{n}", "po_date": "2024-02-01"} for n in range(500)]
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        invoices.deliver("I1,PO7,,,,5,2024-01-31")
        query.processAllAvailable()
        progress = [batch for batch in query.recentProgress if batch.numInputRows][-1]
    finally:
        query.stop()
    metrics = progress.stateOperators[0].customMetrics
    assert (
        metrics["rocksdbGetCount"] < 20
        and metrics["rocksdbTotalBytesReadThroughIterator"] == 0
    )
    assert list(job.warehouse.snapshot().tables) == [RESULT_TABLE]
    assert [row.days_before_po for row in job.result().collect()] == [1]


def test_job_sets_state_partitions_without_changing_session_conf(
    spark, invoices, folder
):
    original_conf = spark.conf.getAll
    invoices.deliver("I1")
    job = InvoiceTotals(invoices.feed, folder)
    job.state_partitions = 3
    job.catch_up()
    state_metadata = (
        spark.read.format("state-metadata").load(f"{folder}/checkpoint").first()
    )
    assert state_metadata.numPartitions == 3
    assert spark.conf.getAll == original_conf


def test_early_invoices_are_detected_with_one_state_row_per_order(
    spark, invoices, orders, folder
):
    job = EarlyInvoiceAlerts(invoices.feed, orders.feed, folder)
    valid_invoices = "\n".join(f"I{n},PO1,,,,5,2024-03-01" for n in range(300))
    for invoice_records, order_records in [
        (
            f"A,PO1,,,,5,2024-01-31\nA,PO1,,,,5,2024-01-31\n{valid_invoices}",
            "PO2,,,,,,2024-02-01",
        ),
        ("B,PO2,,,,5,2024-01-30\nC,PO2,,,,5,2024-02-02", "PO1,,,,,,2024-02-01"),
        ("D,PO1,,,,5,2024-01-29", "PO2,,,,,,2024-02-03"),
    ]:
        invoices.deliver(invoice_records)
        orders.deliver(order_records)
        job.catch_up()
    alerts = collect_as_text(job.result().select("invoice_number", "days_before_po"))
    assert sorted(alerts) == ["A 1", "A 1", "B 2", "B 4", "C 1", "D 3"]
    assert spark.read.format("statestore").load(f"{folder}/checkpoint").count() == 2
