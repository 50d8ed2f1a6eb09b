"""Tests for incrementally loading a later export into the boundary-case ledgers."""

import pytest

from sitetally.ledgers import ALL_LEDGERS, INVOICES, ORDERS
from sitetally.operators.cleansing.merging import merge
from sitetally.operators.views.cost import unified_cost
from sitetally.plans.cost_model import (
    MODEL_TABLE,
    refresh_unified_cost,
    write_unified_cost,
)
from sitetally.plans.update import incremental_load, merge_invoices
from sitetally.sources.tables import create_staged_warehouse
from tests.builders import NO_RECORDS, make_df, write_exports, write_tables
from tests.compare import collect_as_text, collect_multiset
from tests.traffic import INVOICE_COUNT, generate_billing_records, shuffled

LATER_ORDERS = """\
PO1,C1,P1,CIV,1,600000000,01/10/2024,Open,2024-12-31
 PO2 ,C2,P1,MEP,2,,2024-02-01,Open,2024-12-31
PO3,,,,,1,,,
PO3,,,,,2,,,
PO5,,,NEW,,5,,,
"""


def snapshot_tables(warehouse):
    return [collect_multiset(warehouse.read(spec.table)) for spec in ALL_LEDGERS]


def test_upsert_logs_action_per_key_and_is_idempotent(staged, tmp_path):
    exports = write_exports(tmp_path / "in", NO_RECORDS, purchase_orders=LATER_ORDERS)
    changes_df = incremental_load(staged, exports).filter(f"dataset = '{ORDERS.name}'")
    assert sorted(collect_as_text(changes_df.drop("dataset"))) == [
        "PO1 CIV 600000000.00 unchanged",
        "PO2 MEP None updated",
        "PO3 CIV 300000000.00 kept",
        "PO4 CIV 105004000.00 kept",
        "PO5 NEW 5.00 inserted",
    ]
    first_load_tables = snapshot_tables(staged)
    rerun_changes_df = incremental_load(staged, exports)
    assert {row.action for row in rerun_changes_df.collect()} == {"unchanged", "kept"}
    assert snapshot_tables(staged) == first_load_tables


def test_merge_replaces_all_staged_rows_of_matching_invoices(spark):
    staged = (
        "A,,,,1,10\nA,,,,1,11\nA,,,,2,12\nA,,,,2,12\n,,,,1,13\n,,,,1,14\nB,,,,,15\n,\n,"
    )
    export = "A,,,,1\nA,,,,1\n,,,,1,13\nB,,,,,16\n,"
    retained = "A,,,,2,12\nA,,,,2,12\n,,,,1,14\nB,,,,,15"
    merged_df = merge(
        make_df(spark, INVOICES, staged), make_df(spark, INVOICES, export), INVOICES
    )
    assert collect_multiset(merged_df) == collect_multiset(
        make_df(spark, INVOICES, f"{retained}\n{export}")
    )


def test_merge_invoices_is_idempotent(staged, tmp_path):
    later_invoices = "I11,PO4,P5,CIV,4,1,,Paid,,\n,,,,,,,,,\n"
    exports = write_exports(tmp_path / "in", vendor_invoices=later_invoices)
    first_merge_rows = collect_multiset(merge_invoices(staged, exports))
    assert sum(first_merge_rows.values()) == 13
    assert collect_multiset(merge_invoices(staged, exports)) == first_merge_rows


def test_merge_invoices_into_empty_warehouse(warehouse, boundary, tmp_path):
    assert collect_multiset(
        merge_invoices(warehouse, write_exports(tmp_path / "in"))
    ) == collect_multiset(boundary.invoices)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"], ids=["patched", "rebuilt"])
def test_refresh_handles_records_moved_between_cost_lines(
    staged, tmp_path, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    exports = write_exports(
        tmp_path / "in",
        NO_RECORDS,
        budget_cost_codes="P1,EXT,,,,9,,,\n",
        purchase_orders="PO4,C4,P3,CIV,4,105004000,,,\n",
        vendor_invoices="I10,PO2,P9,CIV,3,1000,,,,\n",
    )
    lines_df = refresh_unified_cost(staged, exports)
    changes_df = lines_df.select("project_id", "cost_code", "change", "forecast_change")
    assert sorted(collect_as_text(changes_df)) == [
        "P1 CIV same 0.00",
        "P1 EXT new None",
        "P1 MEP changed -1000.00",
        "P2 CIV changed 0.00",
        "P3 CIV changed -4996000.00",
        "P5 CIV changed 4996000.00",
    ]
    assert collect_multiset(staged.read(MODEL_TABLE)) == collect_multiset(
        unified_cost(staged.snapshot().ledgers())
    )


def test_refresh_rebuilds_stale_model(staged, tmp_path):
    write_unified_cost(staged)
    merge_invoices(
        staged, write_exports(tmp_path / "a", vendor_invoices="I20,,P3,CIV,1,8,,,,\n")
    )
    lines_df = refresh_unified_cost(
        staged, write_exports(tmp_path / "b", NO_RECORDS), [ORDERS]
    )
    changed_df = lines_df.filter("change <> 'same'").select(
        "project_id", "forecast_change"
    )
    assert collect_as_text(changed_df) == ["P3 8.00"]


def test_upsert_rewrites_only_parts_with_replaced_records(spark, staged, tmp_path):
    def upsert(orders):
        incremental_load(
            staged, write_exports(tmp_path / "in", NO_RECORDS, purchase_orders=orders)
        )
        return set(staged.snapshot().folders(ORDERS.table))

    staged_parts = set(staged.snapshot().folders(ORDERS.table))
    other_parts = [
        staged.snapshot().folders(spec.table)
        for spec in ALL_LEDGERS
        if spec is not ORDERS
    ]
    first_parts = upsert("PO8,,,,,1\nPO9,,,,,1\n")
    second_parts = upsert("PO9,,,,,2\n")
    assert (
        first_parts & second_parts == staged_parts
        and staged.read(ORDERS.table).count() == 6
    )
    assert all(
        spark.read.parquet(part).columns == list(ORDERS.columns)
        for part in second_parts
    )
    assert other_parts == [
        staged.snapshot().folders(s.table) for s in ALL_LEDGERS if s is not ORDERS
    ]


def test_refresh_avoids_full_invoice_shuffle(spark, tmp_path, no_broadcast):
    warehouse = create_staged_warehouse(
        spark, write_tables(tmp_path, generate_billing_records(), {})
    )
    later_invoices = "I7,PO7,P1,CIV,1,5\nI8,PO8,P1,CIV,2,3\n"
    exports = write_exports(tmp_path / "in", NO_RECORDS, vendor_invoices=later_invoices)
    with shuffled(spark) as shuffle_metrics:
        (line,) = refresh_unified_cost(warehouse, exports).collect()
    assert (line.total_invoiced, line.change) == (INVOICE_COUNT + 7, "changed")
    assert 0 < shuffle_metrics.rows < INVOICE_COUNT / 4
