"""Schemas and keys of the six cost ledgers, and a container for a snapshot of their data."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DATE = DateType()
MONEY = DecimalType(18, 2)

# Join key linking contracts, orders, invoices and accruals to their budget line.
BUDGET_LINE_KEY = ["project_id", "cost_code"]


@dataclass(frozen=True, eq=False)
class LedgerSpec:
    """Schema and key definition for a ledger.

    Attributes:
        name: The dataset name, which is also the name of its export.
        columns: Column types by name, in table order.
        key: The primary key columns; empty if duplicate rows are allowed.
        control_amount: The amount column summed as a control total to check load completeness.
        optional: Columns that an export may omit.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...]
    control_amount: str
    optional: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        """The name of the typed staging table."""
        return f"stg_{self.name}"

    @property
    def identity(self) -> tuple[str, ...]:
        """The business key across record versions: primary key, else invoice number and vendor."""
        return self.key or ("invoice_number", "vendor_id")

    @property
    def schema(self) -> StructType:
        """The schema of the staging table."""
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )


PROJECTS = LedgerSpec(
    name="project_master",
    columns={
        "project_id": TEXT,
        "project_name": TEXT,
        "location": TEXT,
        "project_type": TEXT,
        "planned_start_date": DATE,
        "planned_end_date": DATE,
        "revised_end_date": DATE,
        "currency": TEXT,
        "status": TEXT,
        "total_original_budget": MONEY,
    },
    key=("project_id",),
    control_amount="total_original_budget",
)

BUDGET = LedgerSpec(
    name="budget_cost_codes",
    columns={
        "project_id": TEXT,
        "cost_code": TEXT,
        "cost_description": TEXT,
        "original_budget": MONEY,
        "approved_variations": MONEY,
        "revised_budget": MONEY,
        "revision_date": DATE,
        "revision_reason": TEXT,
        "cost_category": TEXT,
    },
    key=("project_id", "cost_code"),
    control_amount="revised_budget",
)

CONTRACTS = LedgerSpec(
    name="vendor_contracts",
    columns={
        "contract_id": TEXT,
        "project_id": TEXT,
        "cost_code": TEXT,
        "vendor_id": LongType(),
        "vendor_name": TEXT,
        "original_contract_value": MONEY,
        "approved_amendments": MONEY,
        "revised_contract_value": MONEY,
        "contract_start_date": DATE,
        "contract_end_date": DATE,
        "payment_terms_days": IntegerType(),
        "contract_status": TEXT,
    },
    key=("contract_id",),
    control_amount="revised_contract_value",
)

ORDERS = LedgerSpec(
    name="purchase_orders",
    columns={
        "po_number": TEXT,
        "contract_id": TEXT,
        "project_id": TEXT,
        "cost_code": TEXT,
        "vendor_id": LongType(),
        "po_amount": MONEY,
        "po_date": DATE,
        "po_status": TEXT,
        "expected_delivery_date": DATE,
    },
    key=("po_number",),
    control_amount="po_amount",
)

INVOICES = LedgerSpec(
    name="vendor_invoices",
    columns={
        "invoice_number": TEXT,
        "po_number": TEXT,
        "project_id": TEXT,
        "cost_code": TEXT,
        "vendor_id": LongType(),
        "invoice_amount": MONEY,
        "invoice_date": DATE,
        "payment_status": TEXT,
        "payment_date": DATE,
        "due_date": DATE,
    },
    key=(),
    control_amount="invoice_amount",
    optional=("payment_date",),
)

ACCRUALS = LedgerSpec(
    name="accruals",
    columns={
        "accrual_id": TEXT,
        "project_id": TEXT,
        "cost_code": TEXT,
        "vendor_id": LongType(),
        "accrual_month": DATE,
        "accrued_amount": MONEY,
        "accrual_reason": TEXT,
        "reversal_month": DATE,
    },
    key=("accrual_id",),
    control_amount="accrued_amount",
)

ALL_LEDGERS = (PROJECTS, BUDGET, CONTRACTS, ORDERS, INVOICES, ACCRUALS)
KEYED_LEDGERS = tuple(spec for spec in ALL_LEDGERS if spec.key)
# Ledgers whose rows belong to a budget line.
COST_LEDGERS = (BUDGET, CONTRACTS, ORDERS, INVOICES, ACCRUALS)


class Ledgers:
    """A snapshot of the ledgers, loaded lazily so a job only lists files for the ones it reads."""

    def __init__(self, open_ledger: Callable[[LedgerSpec], DataFrame]) -> None:
        self._open = cache(open_ledger)

    @classmethod
    def of(cls, dataframes: Mapping[LedgerSpec, DataFrame]) -> Ledgers:
        """Create an instance from existing DataFrames, regardless of their source."""
        return cls(dataframes.__getitem__)

    def __getitem__(self, spec: LedgerSpec) -> DataFrame:
        return self._open(spec)

    @property
    def projects(self) -> DataFrame:
        return self[PROJECTS]

    @property
    def budget(self) -> DataFrame:
        return self[BUDGET]

    @property
    def contracts(self) -> DataFrame:
        return self[CONTRACTS]

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def invoices(self) -> DataFrame:
        return self[INVOICES]

    @property
    def accruals(self) -> DataFrame:
        return self[ACCRUALS]
