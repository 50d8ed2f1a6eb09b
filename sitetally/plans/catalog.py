"""Registration of warehouse tables and analytical views as Spark SQL temp views."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sitetally.ledgers import ALL_LEDGERS, Ledgers
from sitetally.operators.joins import union_by_name
from sitetally.operators.views import aging, cash, cost, risk, totals
from sitetally.plans.controls import control_total
from sitetally.settings import Settings
from sitetally.sources.warehouse import Snapshot, Warehouse

# Temp views are session-scoped, so the session config tracks their catalog and snapshot version.
_PUBLISHED_CONF_KEY = "spark.sitetally.published"

# Maps each view to the amount column summed for its control total.
VIEW_CONTROL_COLUMNS = {
    "vw_contract_totals": "total_revised_contract",
    "vw_po_totals": "remaining_po_balance",
    "vw_invoice_totals": "total_invoiced",
    "vw_accrual_totals": "total_accrued",
    "vw_unified_cost": "forecast_cost",
    "vw_forecast_summary": "forecast_cost_cr",
    "vw_cashflow_projection": "projected_cash_need_cr",
    "vw_invoice_aging": "invoice_amount",
    "vw_portfolio_risk": "stressed_forecast_cr",
}


def register_views(ledgers: Ledgers, settings: Settings) -> None:
    """Register the six `stg_*` tables and nine `vw_*` views as temp views in the ledgers' session.

    The views are evaluated lazily, so predicate pushdown and column pruning apply to each query.
    """
    views = {spec.table: ledgers[spec] for spec in ALL_LEDGERS} | {
        "vw_contract_totals": totals.contract_totals(ledgers.contracts),
        "vw_po_totals": totals.po_totals(ledgers.orders, ledgers.invoices),
        "vw_invoice_totals": totals.invoice_totals(ledgers.invoices),
        "vw_accrual_totals": totals.accrual_totals(ledgers.accruals),
        "vw_unified_cost": cost.unified_cost(ledgers),
        "vw_forecast_summary": cost.forecast_summary(ledgers, settings),
        "vw_cashflow_projection": cash.cashflow_projection(ledgers, settings),
        "vw_invoice_aging": aging.invoice_aging(ledgers, settings),
        "vw_portfolio_risk": risk.with_risk_rank(risk.project_risk(ledgers, settings)),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


class Catalog:
    """Registers a warehouse's tables and analytical views as temp views and keeps them current.

    Commits through the same `Warehouse` instance are visible immediately. External commits become
    visible on the next method call, which also replaces views registered by any other catalog in
    the session.
    """

    def __init__(self, warehouse: Warehouse, settings: Settings) -> None:
        self._warehouse = warehouse
        self._settings = settings
        self._id = uuid.uuid4().hex
        self.refresh()
        warehouse.on_commit(self._follow)

    def refresh(self) -> None:
        """Update the temp views to the latest warehouse snapshot."""
        self._publish(self._warehouse.snapshot())

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query against the current tables and views."""
        self.refresh()
        return self._warehouse.spark.sql(query)

    def table(self, name: str) -> DataFrame:
        """Return the current rows of a table or view."""
        self.refresh()
        return self._warehouse.spark.table(name)

    def control_totals(self) -> DataFrame:
        """Return the row count and control total of each registered analytical view."""
        self.refresh()
        return union_by_name(
            control_total(
                self._warehouse.spark.table(name), amount_column, view_name=name
            )
            for name, amount_column in VIEW_CONTROL_COLUMNS.items()
        )

    def _follow(self, snapshot: Snapshot) -> None:
        if self._warehouse.spark.conf.get(_PUBLISHED_CONF_KEY, "").startswith(self._id):
            self._publish(snapshot)

    def _publish(self, snapshot: Snapshot) -> None:
        conf = self._warehouse.spark.conf
        version_tag = f"{self._id}:{snapshot.version}"
        if conf.get(_PUBLISHED_CONF_KEY, "") == version_tag:
            return
        register_views(snapshot.ledgers(), self._settings)
        for name in snapshot.tables.keys() - {spec.table for spec in ALL_LEDGERS}:
            snapshot.read(name).createOrReplaceTempView(name)
        conf.set(_PUBLISHED_CONF_KEY, version_tag)
