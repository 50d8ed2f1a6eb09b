"""Tests for loading CSV exports. The invalid records are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from sitetally.ledgers import ALL_LEDGERS, BUDGET, CONTRACTS, INVOICES, ORDERS
from sitetally.plans.controls import run_control_totals
from sitetally.plans.full_run import run_cost_control
from sitetally.plans.load import (
    load_and_itemise,
    load_ledgers,
    profile_exports,
    rejected_table_name,
    strict_load,
    write_staging,
)
from sitetally.plans.validate import SUMMARY_TABLE
from sitetally.settings import JUNE_CLOSE
from sitetally.sources.exports import HeaderError
from tests.builders import NO_RECORDS, write_exports
from tests.compare import collect_multiset, collect_by_key

FAULTY_ORDERS = "PO1,,,,,1,,,\n\tPO1 ,,,,,2,,,\npo1,,,,,4,,,\n,,,,,,,,\nN/A,,,,,8,,,\n"


class Interrupted(Exception):
    pass


def make_interrupt_callback(interrupt_at):
    def on_start(spec):
        if ALL_LEDGERS.index(spec) >= ALL_LEDGERS.index(interrupt_at):
            raise Interrupted

    return on_start


def test_load_matches_exports_and_is_idempotent(warehouse, boundary, tmp_path):
    exports_dir = write_exports(tmp_path / "in")
    for _ in range(2):
        report = collect_by_key(load_ledgers(warehouse, exports_dir), "dataset")
        assert report["vendor_invoices"][1:] == (
            "stg_vendor_invoices",
            13,
            0,
            13,
            890_000_000,
        )
        for spec in ALL_LEDGERS:
            assert collect_multiset(warehouse.read(spec.table)) == collect_multiset(
                boundary[spec]
            )


def test_rows_with_invalid_keys_are_quarantined_with_reason(warehouse, tmp_path):
    budget_csv = "P1,,,,,,,,\nP1,A,,,,,,,\n"
    exports_dir = write_exports(
        tmp_path / "in", purchase_orders=FAULTY_ORDERS, budget_cost_codes=budget_csv
    )
    report = collect_by_key(
        load_ledgers(warehouse, exports_dir, [ORDERS, BUDGET]), "dataset"
    )
    assert report["purchase_orders"][2:] == (5, 4, 1, 4)
    assert report["budget_cost_codes"][2:] == (2, 1, 1, 0)
    rejected_df = warehouse.read(rejected_table_name(ORDERS)).select(
        "po_amount", "refusal_reason"
    )
    expected_reasons = {
        1: "repeated_key",
        2: "repeated_key",
        None: "null_key",
        8: "null_key",
    }
    assert dict(rejected_df.collect()) == expected_reasons


def test_invalid_header_in_last_export_aborts_run_before_any_write(spark, tmp_path):
    exports_dir = write_exports(tmp_path / "in")
    Path(exports_dir, "accruals.csv").write_text("accrual_id\n")
    with pytest.raises(HeaderError):
        run_cost_control(spark, exports_dir, str(tmp_path / "out"), JUNE_CLOSE)
    assert not (tmp_path / "out").exists()


def test_empty_export_truncates_only_its_table(staged, tmp_path):
    assert (
        write_staging(staged, write_exports(tmp_path / "in", NO_RECORDS), CONTRACTS)
        == 0
    )
    contracts_df = staged.read(CONTRACTS.table)
    assert (contracts_df.schema, contracts_df.count()) == (CONTRACTS.schema, 0)
    assert staged.read(ORDERS.table).count() == 4


def test_strict_load_with_invalid_keys_leaves_warehouse_unchanged(staged, tmp_path):
    snapshot_before = staged.snapshot()
    exports_dir = write_exports(
        tmp_path / "in", NO_RECORDS, purchase_orders=FAULTY_ORDERS
    )
    report = collect_by_key(strict_load(staged, exports_dir), "dataset")
    assert report["purchase_orders"][1:] == (5, 2, 2, "REFUSED", 4)
    assert report["vendor_invoices"][1:] == (0, 0, 0, "REFUSED", 13)
    assert staged.snapshot() == snapshot_before


def test_strict_load_with_valid_keys_overwrites_all_tables(staged, tmp_path):
    exports_dir = write_exports(
        tmp_path / "in", NO_RECORDS, vendor_invoices=2 * "I1,,,,,,,,,\n"
    )
    report = collect_by_key(strict_load(staged, exports_dir), "dataset")
    assert report["vendor_invoices"][1:] == (2, 0, 0, "LOADED", 2)
    assert [staged.read(spec.table).count() for spec in ALL_LEDGERS] == [
        0,
        0,
        0,
        0,
        2,
        0,
    ]


def test_exports_can_be_profiled_without_loading(spark, tmp_path):
    exports_dir = write_exports(
        tmp_path, purchase_orders="PO1,,,,,abc,,,\nPO2,,,,,NA,,,\n"
    )
    profile = collect_by_key(
        profile_exports(spark, exports_dir), "dataset", "column_name"
    )
    assert len(profile) == 58
    assert profile["purchase_orders", "po_amount"][2:] == (2, 1, 1)


def test_run_restarted_twice_matches_uninterrupted_run(spark, staged, tmp_path):
    exports_dir = write_exports(tmp_path / "in", project_master="P1,Renamed,,,,,,,,7\n")
    args = (spark, exports_dir, str(staged.root), JUNE_CLOSE)
    snapshot_before = staged.snapshot()
    for interrupt_at in (BUDGET, ORDERS):
        with pytest.raises(Interrupted):
            run_cost_control(*args, on_start=make_interrupt_callback(interrupt_at))
        assert staged.snapshot() == snapshot_before

    result_df = run_cost_control(*args)
    run_totals_df = result_df.select(
        "rules_passed", "rules_failed", "total_exposure_cr"
    )
    assert collect_multiset(run_totals_df) == {(0, 9, 97): 9}
    totals = collect_by_key(run_control_totals(staged), "table_name")
    assert totals["stg_project_master"][1:] == (1, 7)
    assert totals[SUMMARY_TABLE][1:] == (9, 97)
    assert len(list((tmp_path / "staged" / "stg_project_master").iterdir())) == 1


def test_restart_reloads_file_modified_after_interruption(warehouse, tmp_path):
    exports_dir = write_exports(tmp_path / "in")
    with pytest.raises(Interrupted):
        load_ledgers(
            warehouse, exports_dir, [BUDGET, ORDERS], make_interrupt_callback(ORDERS)
        )
    write_exports(exports_dir, budget_cost_codes="P9,A,,,,,,,\n")
    load_ledgers(warehouse, exports_dir, [BUDGET, ORDERS])
    assert [row.project_id for row in warehouse.read(BUDGET.table).collect()] == ["P9"]


def test_pads_missing_fields_and_quarantines_raw_records_with_extra_fields(
    warehouse, tmp_path
):
    unquoted_comma = 'PO1,,,,,1,200.00,,"Open\nstill",'
    trailing_comma = "PO2,,,,,5,,,,"
    orders_csv = f"PO1,,,,,7\n\n{unquoted_comma}\n  \n{trailing_comma}\nPO3\nPO3\n"
    exports_dir = write_exports(
        tmp_path, NO_RECORDS, purchase_orders=orders_csv, vendor_invoices="," * 10
    )
    report = collect_by_key(load_and_itemise(warehouse, exports_dir), "dataset")
    assert report["purchase_orders"][1:] == (5, 2, 2, 1, 7, 7)
    assert report["vendor_invoices"][1:] == (1, 1, 0, 0, 0, 0)
    assert collect_multiset(
        warehouse.read(rejected_table_name(ORDERS)).select(
            "refusal_reason", "record_text"
        )
    ) == {
        ("too_many_cells", unquoted_comma): 1,
        ("too_many_cells", trailing_comma): 1,
        ("repeated_key", None): 2,
    }
    assert warehouse.read(rejected_table_name(INVOICES)).count() == 1


def test_strict_load_rejects_extra_fields_and_leaves_no_uncommitted_files(
    warehouse, tmp_path
):
    exports_dir = write_exports(tmp_path / "in", NO_RECORDS, vendor_invoices="," * 10)
    assert strict_load(warehouse, exports_dir).first().verdict == "REFUSED"
    assert not list((tmp_path / "warehouse").rglob("*.parquet"))


def test_valid_ledger_is_written_once(warehouse, tmp_path, monkeypatch):
    written_paths = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, *options):
        written_paths.append(path)
        original_parquet(writer, path, *options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    load_ledgers(warehouse, write_exports(tmp_path / "in"), [ORDERS])
    ledger_path, key_check_path = written_paths
    assert [ledger_path] == warehouse.snapshot().folders(ORDERS.table)
    assert not Path(key_check_path.removeprefix("file:")).exists()
