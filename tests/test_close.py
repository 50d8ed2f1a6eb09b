"""Tests for the month-end close on the boundary-case ledgers."""

from pathlib import Path

import pytest

from sitetally.plans.close import (
    PeriodClosed,
    close_control_totals,
    close_month,
    read_close,
)
from sitetally.settings import JULY_CLOSE, JUNE_CLOSE
from sitetally.sources.exports import HeaderError
from sitetally.sources.tables import create_staged_warehouse
from sitetally.sources.warehouse import MissingTable
from tests.builders import NO_RECORDS, write_exports, write_tables
from tests.compare import collect_by_key
from tests.traffic import INVOICE_COUNT, generate_billing_records, shuffled


def test_close_is_atomic_idempotent_and_preserves_prior_period(spark, staged, tmp_path):
    def run_close(exports_dir, settings):
        return collect_by_key(
            close_month(spark, exports_dir, str(staged.root), settings), "table_name"
        )

    june_totals = run_close(None, JUNE_CLOSE)
    assert len(june_totals) == 17 and june_totals["exceptions_summary"][2:] == (9, 97)

    snapshot_before = staged.snapshot()
    invalid_exports_dir = write_exports(tmp_path / "faulty")
    Path(invalid_exports_dir, "accruals.csv").write_text("accrual_id\n")
    with pytest.raises(HeaderError):
        run_close(invalid_exports_dir, JULY_CLOSE)
    with pytest.raises(MissingTable):
        read_close(staged, JULY_CLOSE.as_of)

    exports_dir = write_exports(
        tmp_path / "in", NO_RECORDS, vendor_invoices="I20,,P1,CIV,1,5\n,\n"
    )
    july_totals = run_close(exports_dir, JULY_CLOSE)
    assert staged.snapshot().version == snapshot_before.version + 1
    assert july_totals["stg_vendor_invoices"][2:] == (15, 890_000_005)
    assert (
        july_totals["exception_log"].row_count
        == june_totals["exception_log"].row_count + 4
    )
    assert run_close(exports_dir, JULY_CLOSE) == july_totals
    assert (
        collect_by_key(close_control_totals(staged, JUNE_CLOSE.as_of), "table_name")
        == june_totals
    )
    with pytest.raises(PeriodClosed):
        run_close(None, JUNE_CLOSE)


def test_close_avoids_full_invoice_shuffle(spark, tmp_path, no_broadcast):
    warehouse = create_staged_warehouse(
        spark, write_tables(tmp_path, generate_billing_records(), {})
    )
    updated_invoice = "I7,PO7,P1,CIV,1,5,1899-12-31\n"
    exports_dir = write_exports(
        tmp_path / "in", NO_RECORDS, vendor_invoices=updated_invoice
    )
    with shuffled(spark) as shuffle_metrics:
        totals = collect_by_key(
            close_month(spark, exports_dir, str(warehouse.root), JULY_CLOSE),
            "table_name",
        )
    assert totals["stg_vendor_invoices"][2:] == (INVOICE_COUNT, INVOICE_COUNT + 4)
    failed_rules_df = warehouse.read("exceptions_summary").filter("status = 'FAIL'")
    assert dict(failed_rules_df.select("rule", "violation_count").collect()) == {
        "invoice_before_po_date": 2
    }
    assert 0 < shuffle_metrics.rows < INVOICE_COUNT / 4
