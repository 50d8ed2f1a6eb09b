"""Test shuffle volume when previewing an export that is too large to broadcast."""

import pytest

from sitetally.ledgers import INVOICES
from sitetally.plans import queries as jobs
from tests.builders import write_tables
from tests.compare import collect_as_text
from tests.traffic import INVOICE_COUNT, generate_billing_records, shuffled


@pytest.fixture
def backdated(tmp_path, no_broadcast):
    """Write staged tables and an export that backdates one invoice to before its purchase order."""
    staged = generate_billing_records()
    raw_invoice = {name: str(value) for name, value in staged[INVOICES.name][7].items()}
    export = {INVOICES.name: [raw_invoice | {"invoice_date": "1899-12-31"}]}
    return write_tables(tmp_path, staged, export)


def test_exception_movement_avoids_full_invoice_shuffle(spark, backdated):
    with shuffled(spark) as shuffle_metrics:
        movements = collect_as_text(
            jobs.exception_movement(spark, backdated).select("record_id", "movement")
        )
    assert sorted(movements) == ["I0 same", "I7 new"]
    assert 0 < shuffle_metrics.rows < INVOICE_COUNT / 4


def test_audit_trail_shuffles_only_updated_records(spark, backdated):
    with shuffled(spark) as shuffle_metrics:
        audit_trail = collect_as_text(jobs.ledger_audit_trail(spark, backdated))
    assert audit_trail == [
        "vendor_invoices I7 None 1 invoice_date 1900-01-01 1899-12-31"
    ]
    assert 0 < shuffle_metrics.rows < INVOICE_COUNT / 100
