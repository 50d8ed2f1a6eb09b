"""Test data builders for small ledgers. All projects, vendors and amounts are synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sitetally.ledgers import ALL_LEDGERS, DATE, MONEY, TEXT, Ledgers
from sitetally.sources.exports import build_string_schema

# Five projects that cover the threshold boundary values as of 2024-06-30.
#   P1: critical, every aging boundary, exactly 95% utilisation, an unbudgeted accrual
#   P2: exactly 20% variation and amendment, 100% utilisation, 10% variance, 20 crore cash need
#   P3: no budget and no activity
#   P4: no budget lines, an invoice with an unknown PO, exactly 50 crore cash need
#   P5: 5.004% variance, a duplicate invoice, a negative PO balance
BOUNDARY_RECORDS = {
    "project_master": """\
P1,Tower,North,Residential,2024-01-01,2025-12-31,,INR,Active,540000000
P2,Mall,South,Commercial,2024-01-01,2025-12-31,2026-03-31,INR,Active,250000000
P3,Depot,East,Industrial,2024-01-01,2025-12-31,,INR,Planned,0
P4,Bridge,West,Infrastructure,2024-01-01,2025-12-31,,INR,Active,0
P5,Clinic,North,Commercial,2024-01-01,2024-05-31,,INR,Completed,100000000
""",
    "budget_cost_codes": """\
P1,CIV,Civil works,400000000,100000000,500000000,2024-03-01,Scope added,Civil
P1,MEP,Services,140000000,-40000000,100000000,2024-03-01,Scope cut,MEP
P2,CIV,Civil works,250000000,50000000,300000000,2024-03-01,Scope added,Civil
P3,CIV,Civil works,0,0,0,,,Civil
P5,CIV,Civil works,100000000,0,100000000,,,Civil
""",
    "vendor_contracts": """\
C1,P1,CIV,1,Vendor 1,500000000,125000000,625000000,2024-01-01,2025-12-31,30,Active
C2,P1,MEP,2,Vendor 2,95000000,0,95000000,2024-01-01,2025-12-31,30,Active
C3,P2,CIV,3,Vendor 3,250000000,50000000,300000000,2024-01-01,2025-12-31,30,Active
C4,P5,CIV,4,Vendor 4,90000000,0,90000000,2024-01-01,2024-05-31,30,Closed
""",
    "purchase_orders": """\
PO1,C1,P1,CIV,1,600000000,2024-01-10,Open,2024-12-31
PO2,C2,P1,MEP,2,90000000,2024-02-01,Open,2024-12-31
PO3,C3,P2,CIV,3,300000000,2024-01-15,Closed,2024-05-31
PO4,C4,P5,CIV,4,105004000,2024-03-01,Closed,2024-04-30
""",
    "vendor_invoices": """\
I1,PO1,P1,CIV,1,100000000,2024-01-05,Paid,2024-02-01,2024-02-04
I2,PO1,P1,CIV,1,10000000,2024-03-01,Unpaid,,2024-06-30
I3,PO1,P1,CIV,1,10000000,2024-03-01,Unpaid,,2024-05-31
I4,PO1,P1,CIV,1,10000000,2024-03-01,Unpaid,,2024-05-30
I5,PO1,P1,CIV,1,10000000,2024-03-01,Unpaid,,2024-05-01
I6,PO1,P1,CIV,1,10000000,2024-03-01,Unpaid,,2024-04-30
I7,PO1,P1,CIV,1,10000000,2024-03-01,Unpaid,,2024-04-01
I8,PO1,P1,CIV,1,10000000,2024-03-01,Unpaid,,2024-03-31
I9,PO1,P1,CIV,1,10000000,2024-03-01,Unpaid,,
I10,PO3,P2,CIV,3,100000000,2024-02-01,Disputed,,2024-03-02
I11,PO4,P5,CIV,4,55000000,2024-03-01,Paid,2024-03-20,2024-03-31
I11,PO4,P5,CIV,4,55000000,2024-03-01,Paid,2024-03-20,2024-03-31
I12,POX,P4,CIV,5,500000000,2024-06-15,Unpaid,,2024-07-15
""",
    "accruals": """\
AC1,P1,CIV,1,2024-06-01,20000000,Unbilled work,2024-07-01
AC2,P2,CIV,3,2024-05-01,10050000,Unbilled work,2024-06-01
AC3,P2,CIV,3,2024-05-01,9950000,Unbilled work,2024-06-30
AC4,P2,CIV,3,2024-05-01,10000000,Unbilled work,
AC5,P1,EXT,1,2024-06-01,5000000,Unbudgeted work,2024-08-01
""",
}
NO_RECORDS = dict.fromkeys(BOUNDARY_RECORDS, "")

_LINE_COLUMNS = {"project_id": pa.string(), "cost_code": pa.string()}
_SITE_COLUMNS = {
    "line_baselines": {
        **_LINE_COLUMNS,
        "baseline_start": pa.date32(),
        "baseline_finish": pa.date32(),
    },
    "line_progress": {
        "progress_id": pa.int64(),
        **_LINE_COLUMNS,
        "progress_month": pa.date32(),
        "percent_complete": pa.decimal128(5, 2),
    },
}


def make_csv_header(spec):
    return ",".join(spec.columns) + "\n"


def write_exports(output_dir, records=BOUNDARY_RECORDS, **overrides):
    """Write the six CSV exports with optional per-dataset overrides and return the directory."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for spec in ALL_LEDGERS:
        text = make_csv_header(spec) + overrides.get(spec.name, records[spec.name])
        Path(output_dir, f"{spec.name}.csv").write_text(text, encoding="utf-8")
    return str(output_dir)


def _parse_value(value, data_type):
    if value is None or data_type == TEXT:
        return value
    parse = {DATE: date.fromisoformat, MONEY: Decimal}.get(data_type, int)
    return parse(str(value))


def make_arrow_table(spec, rows):
    """Build a typed Arrow table from unquoted CSV lines or dicts. Missing values become null."""
    if isinstance(rows, str):
        csv_rows = (
            [cell or None for cell in line.split(",")] for line in rows.splitlines()
        )
        rows = [dict(zip(spec.columns, values)) for values in csv_rows]
    columns = {
        name: [_parse_value(row.get(name), data_type) for row in rows]
        for name, data_type in spec.columns.items()
    }
    return pa.table(columns, to_arrow_schema(spec.schema))


def make_df(spark, spec, rows):
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def ledgers(spark, **rows):
    """Build Ledgers from rows keyed by dataset name. Omitted datasets are empty."""
    return Ledgers.of(
        {spec: make_df(spark, spec, rows.get(spec.name, [])) for spec in ALL_LEDGERS}
    )


def write_tables(output_dir, staged_rows, raw_rows):
    """Write `stg_*`, `raw_*` and site tables from rows keyed by dataset and return the directory."""
    for spec in ALL_LEDGERS:
        staged_table = make_arrow_table(spec, staged_rows.get(spec.name, []))
        pq.write_table(staged_table, f"{output_dir}/{spec.table}.parquet")
        raw_schema = to_arrow_schema(build_string_schema(spec.columns))
        raw_table = pa.Table.from_pylist(raw_rows.get(spec.name, []), raw_schema)
        pq.write_table(raw_table, f"{output_dir}/raw_{spec.name}.parquet")
    for name, columns in _SITE_COLUMNS.items():
        site_table = pa.Table.from_pylist(staged_rows.get(name, []), pa.schema(columns))
        pq.write_table(site_table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


_EDGE_CASE_VALUES = {
    "project_id": [f"P{number}" for number in range(14)] + ["p1", "P1 ", ""],
    "cost_code": ["001", "1", "CIV", "civ", "MEP", "", "\N{GRINNING FACE}"],
    "contract_id": [f"C{number}" for number in range(70)] + [""],
    "po_number": [f"PO{number}" for number in range(110)] + [""],
    "accrual_id": [f"A{number}" for number in range(120)],
    "invoice_number": [f"{prefix}{n}" for n in range(40) for prefix in ("I-", "i ")]
    + ["", "-", "/"],
    "vendor_id": [1] * 12 + list(range(-1, 24)) + [2**62],
    "vendor_name": [f"{prefix}{n}" for n in range(30) for prefix in ("Firm ", "FIRM.")]
    + ["", ". ,"],
    "payment_terms_days": [0, 30, 90],
    "payment_status": ["Paid", "Unpaid"] * 3 + ["paid", "Unpaid ", "Disputed"],
    "po_status": ["Open", "Open", "open", "Closed"],
    "status": ["Active", "Completed", "completed"],
}
_EDGE_CASE_AMOUNTS = [
    *("0", "0.01", "-0.01", "49999.99", "50000", "-50000", "500", "10050000"),
    *("20000000", "20000000.01", "95000000", "94999999.99", "100000000", "120000000"),
    *("-95000000", "-100000000", "200000000", "500000000"),
]
_EDGE_CASE_DAY_OFFSETS = [
    *(-4000, -400, -366, -365, -335),
    *(-91, -90, -61, -60, -38, -31, -30, -7, -1, 0, 1, 31, 400),
]
_EDGE_CASE_TEXT = ["North", "north", "", " ", 'a "b", c\\', "two\nlines"]
_DIRTY_VALUES = [
    *("NA", " NA", "\\N", "", " "),
    *("soon", "1,000", "2024-02-30", "30.5", "1e3", "3/5/2024"),
]


def generate_edge_case_rows(seed, as_text=False):
    """Generate low-cardinality random rows that mix nulls, ties, zeros, orphans and duplicates."""
    rng = random.Random(seed)
    values_by_type = {
        MONEY: _EDGE_CASE_AMOUNTS,
        DATE: [date(2024, 6, 30) + timedelta(days) for days in _EDGE_CASE_DAY_OFFSETS],
        TEXT: _EDGE_CASE_TEXT,
    }

    def generate_value(name, data_type):
        if rng.random() < 0.12:
            return None
        value = rng.choice(_EDGE_CASE_VALUES.get(name) or values_by_type[data_type])
        if not as_text:
            return value
        return rng.choice([str(value)] * 8 + [f"\t{value} ", rng.choice(_DIRTY_VALUES)])

    tables = {}
    for spec, row_count in zip(ALL_LEDGERS, (24, 90, 90, 160, 400, 120)):
        rows = [
            {
                name: generate_value(name, data_type)
                for name, data_type in spec.columns.items()
            }
            for _ in range(row_count // 2 if as_text else row_count)
        ]
        rows += [*rng.sample(rows, 3), {}, {}]
        if spec.key and not as_text:
            rows_by_key = {tuple(map(row.get, spec.key)): row for row in rows}
            rows = [row for key, row in rows_by_key.items() if None not in key]
        tables[spec.name] = rows
    if not as_text:
        line_keys = [
            {name: row[name] for name in _LINE_COLUMNS}
            for row in tables["budget_cost_codes"]
        ]
        percentages = [
            None,
            *map(Decimal, ("-1", "0", "0.01", "33.33", "50", "100", "100.01")),
        ]
        tables["line_baselines"] = [
            line_key
            | {
                name: generate_value(name, DATE)
                for name in ("baseline_start", "baseline_finish")
            }
            for line_key in line_keys[5:]
        ]
        tables["line_progress"] = [
            rng.choice(line_keys)
            | {
                "progress_id": progress_id,
                "progress_month": generate_value("progress_month", DATE),
            }
            | {"percent_complete": rng.choice(percentages)}
            for progress_id in range(300)
        ]
    return tables
