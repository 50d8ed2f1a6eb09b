"""Tests for discovering, validating and reading CSV exports. The malformed files are synthetic."""

import csv
import gzip
import io
import random
from collections import Counter

import pytest

from sitetally.ledgers import ACCRUALS, INVOICES
from sitetally.sources.csv_files import ONE_LINE_RECORDS_CONF_KEY, write_csv
from sitetally.sources.exports import HeaderError, read_ledger, build_string_schema
from tests.builders import make_csv_header
from tests.compare import collect_multiset


@pytest.fixture
def read(spark, tmp_path):
    def read_csv_text(text, spec=ACCRUALS):
        (tmp_path / f"{spec.name}.csv").write_bytes(text.encode())
        return read_ledger(spark, str(tmp_path), spec)

    return read_csv_text


def test_missing_export_error_includes_file_name(spark, tmp_path):
    (tmp_path / "accruals").mkdir()
    (tmp_path / "accruals" / "_SUCCESS").touch()
    with pytest.raises(FileNotFoundError, match="accruals.csv"):
        read_ledger(spark, str(tmp_path), ACCRUALS)


def test_header_only_file_returns_no_rows(read):
    df = read(make_csv_header(ACCRUALS))
    assert df.columns == list(ACCRUALS.columns)
    assert df.count() == 0


def test_header_error_lists_all_invalid_columns(read):
    valid_columns = "vendor_id,accrual_month,accrued_amount,accrual_reason"
    with pytest.raises(HeaderError) as exc_info:
        read(f"Accrual_ID,project_id,project_id,{valid_columns}\n")
    message = str(exc_info.value)
    assert "missing columns ['accrual_id', 'cost_code', 'reversal_month']" in message
    assert "unknown columns ['Accrual_ID']" in message
    assert "repeated columns ['project_id']" in message


def test_rejects_file_without_header(read):
    with pytest.raises(HeaderError):
        read("")


def test_payment_date_column_is_optional(read):
    df = read(
        make_csv_header(INVOICES).replace("payment_date,", "")
        + "I1,,,,,5,,Paid,2024\n",
        INVOICES,
    )
    row = df.first()
    assert (row.payment_status, row.payment_date, row.due_date) == (
        "Paid",
        None,
        "2024",
    )


def test_handles_quoting_bom_and_crlf(read):
    lines = [
        make_csv_header(ACCRUALS).strip(),
        'A1, P1 ,001,NA,"",a\\,"x ""q"", y\nz",',
        "",
        ",,,,,,,",
    ]
    df = read("\N{ZERO WIDTH NO-BREAK SPACE}" + "\r\n".join(lines))
    assert list(collect_multiset(df)) == [
        ("A1", " P1 ", "001", "NA", None, "a\\", 'x "q", y\nz', None),
        (None,) * 8,
    ]


def test_read_fails_on_extra_delimiter(read):
    with pytest.raises(Exception, match="too many cells"):
        read(
            make_csv_header(ACCRUALS)
            + "A1,P1,001,1,2024-03-01,1,200.00,Work,2024-04-01\n"
        ).collect()


def test_resolves_columns_by_name_across_column_orders_and_compression(spark, tmp_path):
    accruals_dir = tmp_path / "accruals"
    accruals_dir.mkdir()
    columns = list(ACCRUALS.columns)
    (accruals_dir / "site [1].csv").write_text(2 * (",".join(columns) + "\n"))
    reversed_csv = 2 * (",".join(columns[::-1]) + "\n")
    (accruals_dir / "site 2.csv.gz").write_bytes(gzip.compress(reversed_csv.encode()))
    assert collect_multiset(read_ledger(spark, str(tmp_path), ACCRUALS)) == {
        tuple(columns): 2
    }


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    values = ['"', '""', " ", "\t", "a\r\nb", "\n", "\\", 'a\\"', "#1", ","]
    values.append("\N{BUILDING CONSTRUCTION}" * 50_000)
    df = spark.createDataFrame(
        [(value,) * 8 for value in values], build_string_schema(ACCRUALS.columns)
    )
    write_csv(df, str(tmp_path / "accruals"))
    assert collect_multiset(
        read_ledger(spark, str(tmp_path), ACCRUALS)
    ) == collect_multiset(df)


@pytest.fixture
def small_tasks(configure):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "characters", ['ab ,"\\', 'ab ,"\\\n\n'], ids=["one_line", "many_lines"]
)
def test_large_file_is_read_correctly_into_multiple_partitions(
    read, small_tasks, characters, line_end
):
    rng = random.Random(0)
    records = [
        tuple(
            "".join(rng.choices(characters, k=rng.randrange(5))) or None
            for _ in range(8)
        )
        for _ in range(1500)
    ]
    records[700:700] = [(characters * 1000,) * 8, (None,) * 8, (None,) * 8]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [ACCRUALS.columns, *records, ()]
    )
    df = read(buffer.getvalue())
    assert df.rdd.getNumPartitions() > 4
    assert collect_multiset(df) == Counter(records)


def test_large_file_with_unescaped_quotes_is_read_correctly(read, small_tasks):
    df = read(
        make_csv_header(ACCRUALS) + 500 * 'A1,,,,,,4" pipe,\nA2,,,,,,"two\nlines",\n'
    )
    assert collect_multiset(df.select("accrual_reason")) == {
        ('4" pipe',): 500,
        ("two\nlines",): 500,
    }


def test_read_fails_on_extra_delimiter_in_large_file(read, small_tasks):
    with pytest.raises(Exception, match="too many cells"):
        read(
            make_csv_header(ACCRUALS)
            + 500 * 'A2,,,,,,"two\nlines",\n'
            + "A3,,,,,1,200,,\n"
        ).collect()


@pytest.mark.parametrize("task_bytes", ["4096", "128m"])
@pytest.mark.parametrize(
    "line_end, odd_lines",
    [
        ("\n", {100: 'A,,,,,,pipe 4",', 900: 'A,,,,,,pipe 6",'}),
        ("\n", {100: 'A,,,,,,pipe 4",'}),
        ("\n", {100: 'A,,,,,,"one\rtwo",'}),
        ("\r\n", {100: 'A,,,,,,"one\r\ntwo",'}),
        ("\r", {100: 'A,,,,,,"one\ntwo",'}),
        (
            "\n",
            {100: "   ", 101: "", 102: 'A,"short, "",,,,,,,,"" and\nquoted"', 999: " "},
        ),
    ],
)
def test_read_result_is_independent_of_partition_size(
    read, configure, task_bytes, line_end, odd_lines
):
    configure("spark.sql.files.maxPartitionBytes", task_bytes)
    lines = [
        odd_lines.get(number, f"A{number},P1,001,1,,5,Work,") for number in range(1000)
    ]
    text = line_end.join([make_csv_header(ACCRUALS).strip(), *lines, ""])
    _, *records = (
        row for row in csv.reader(io.StringIO(text, newline="")) if "".join(row).strip()
    )
    df = read(text)
    assert df.count() == len(records)
    assert collect_multiset(df) == Counter(
        tuple(x or None for x in (row + [""] * 8)[:8]) for row in records
    )


def test_single_line_records_are_partitioned_without_shuffle(
    read, small_tasks, configure, capsys
):
    configure(ONE_LINE_RECORDS_CONF_KEY, "true")
    df = read(make_csv_header(ACCRUALS) + 1000 * 'A1,,,,,,"pipe, 4""",\n  \nA2\n')
    df.explain()
    assert "Exchange" not in capsys.readouterr().out and df.rdd.getNumPartitions() > 4
    assert collect_multiset(df.select("accrual_reason")) == {
        ('pipe, 4"',): 1000,
        (None,): 1000,
    }
