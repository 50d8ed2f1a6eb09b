"""End-to-end CLI tests, from CSV input to printed and exported results."""

import pytest

from sitetally.cli import REPORTS, main
from sitetally.session import SHUFFLE_PARTITIONS, size_shuffles
from tests.builders import NO_RECORDS, write_exports


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main(list(map(str, args))) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_run_output_is_queryable_with_sql_and_reports(run, tmp_path):
    exports_dir = write_exports(tmp_path / "in")
    output_dir = tmp_path / "out"
    as_of_args = ("--as-of", "2024-06-30")
    summary = run("run", exports_dir, output_dir, *as_of_args)
    assert "|po_over_invoiced|PO|1|0.50|FAIL|2024-06-30|0|9|97.00|" in summary
    assert "|P1|Critical|" in run(
        "sql",
        output_dir,
        "SELECT project_id, combined_risk FROM vw_portfolio_risk",
        *as_of_args,
    )
    cash_report = run(
        "report", output_dir, "cash_risk_table", *as_of_args, "--cash-high", 1e8
    )
    assert "|P4|Bridge|50.00|High|" in cash_report


def test_validate_all_rules_writes_log_and_csv(run, staged, tmp_path):
    run("validate", staged.root, "--all-rules", "--log", "--csv", tmp_path / "summary")
    (csv_path,) = (tmp_path / "summary").glob("*.csv")
    assert len(csv_path.read_text().splitlines()) == 15
    assert staged.read("exception_log").count() > 0
    assert f"|exceptions_summary|{staged.root}/exceptions_summary/" in run(
        "tables", staged.root
    )


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark, configure):
    configure(SHUFFLE_PARTITIONS, "5")
    size_shuffles(spark, 2**40)
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "5"
    spark.conf.unset(SHUFFLE_PARTITIONS)
    size_shuffles(spark, 2**40)
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "4096"


def test_previews_and_then_applies_export(run, staged, tmp_path):
    exports_dir = write_exports(
        tmp_path / "in", NO_RECORDS, accruals="AC9,P2,CIV,,,90000000,,\n"
    )
    as_of_args = ("--as-of", "2024-06-30")
    snapshot_before = staged.snapshot()
    preview_output = run("preview", exports_dir, staged.root, "risk", *as_of_args)
    assert "|P2|Medium|High|10.00|40.00|20.00|20.00|2|1|worse|" in preview_output
    assert staged.snapshot() == snapshot_before
    assert "|changed|90000000.00|" in run("refresh-cost", exports_dir, staged.root)
    assert "|AC9|CIV|90000000.00|unchanged|" in run("upsert", exports_dir, staged.root)


def test_invalid_input_reports_error_and_exits_nonzero(run, staged, tmp_path, caplog):
    run("load", tmp_path / "nowhere", staged.root, status=1)
    assert "project_master.csv" in caplog.text
    exports_dir = write_exports(tmp_path / "in", accruals=",,,,,,,\n")
    assert "REFUSED" in run("load", exports_dir, staged.root, "--strict", status=1)
    run("sql", staged.root, "SELECT no_such_column FROM vw_po_totals", status=1)


def test_streamed_invoice_table_feeds_downstream_query(run, staged, tmp_path):
    write_exports(tmp_path / "in")
    (tmp_path / "inbox").mkdir()
    (tmp_path / "in" / "vendor_invoices.csv").rename(tmp_path / "inbox" / "june.csv")
    run("stream", "load", tmp_path / "inbox", tmp_path / "load")
    invoices_dir = tmp_path / "load" / "stg_vendor_invoices"
    args = ("stream", "over-invoiced", invoices_dir, tmp_path / "alerts")
    run(*args, status=1)
    assert "|PO4|P5|CIV|10.50|11.00|0.50|" in run(*args, "--against", staged.root)


def test_every_report_has_docstring():
    assert len(REPORTS) > 50 and all(query.__doc__ for query in REPORTS.values())
