"""Helpers for generating synthetic ledgers and measuring shuffle volume."""

from contextlib import contextmanager
from types import SimpleNamespace

from sitetally.ledgers import INVOICES, ORDERS

INVOICE_COUNT = 20_000
ORDER_COUNT = 200


def generate_billing_records():
    """Generate purchase orders, each with many invoices on distinct dates.

    Only the first invoice, I0, predates its order.
    """
    line = {"project_id": "P1", "cost_code": "CIV", "vendor_id": 1}
    orders = [
        {**line, "po_number": f"PO{n}", "po_amount": 1000, "po_date": "1900-01-01"}
        for n in range(ORDER_COUNT)
    ]
    invoices = [
        {
            **line,
            "invoice_number": f"I{n}",
            "po_number": f"PO{n % ORDER_COUNT}",
            "invoice_amount": 1,
            "invoice_date": f"{1900 + n // ORDER_COUNT if n else 1899}-01-01",
        }
        for n in range(INVOICE_COUNT)
    ]
    return {"budget_cost_codes": "P1,CIV", ORDERS.name: orders, INVOICES.name: invoices}


def _iter_shuffle_records_by_stage(spark):
    context = spark.sparkContext
    context._jsc.sc().listenerBus().waitUntilEmpty()
    no_quantiles = context._gateway.new_array(context._jvm.double, 0)
    stages = (
        context._jsc.sc()
        .statusStore()
        .stageList(None, False, False, no_quantiles, None)
    )
    stages_newest_first = stages.iterator()
    while stages_newest_first.hasNext():
        stage = stages_newest_first.next()
        yield stage.stageId(), stage.shuffleWriteRecords()


@contextmanager
def shuffled(spark):
    """Count the shuffle records written by jobs run inside the block.

    Yields a metrics object whose `rows` attribute holds the total once the block exits.
    """
    shuffle_metrics = SimpleNamespace(rows=0)
    baseline_stage_id, _ = next(_iter_shuffle_records_by_stage(spark), (-1, 0))
    yield shuffle_metrics
    for stage_id, record_count in _iter_shuffle_records_by_stage(spark):
        if stage_id <= baseline_stage_id:
            break
        shuffle_metrics.rows += record_count
