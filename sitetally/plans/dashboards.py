"""Build and write the datasets that back the dashboard pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sitetally.functions.money import sum_or_zero
from sitetally.ledgers import BUDGET_LINE_KEY, Ledgers
from sitetally.operators.joins import full_outer_join
from sitetally.operators.reports import dashboards
from sitetally.operators.views import cash, cost, risk, totals
from sitetally.session import run_concurrently, create_literal_df
from sitetally.settings import Settings
from sitetally.sources.scratch import IntermediateTables
from sitetally.sources.warehouse import Table, Warehouse

# Page -> dataset -> column summed for the dataset's control total.
PAGES = {
    "portfolio_overview": {
        "portfolio_kpis": "forecast_cost_cr",
        "budget_vs_forecast": "variance_cr",
        "cost_by_category": "forecast_cost_cr",
    },
    "financial_control": {
        "contract_vs_budget": "total_contract",
        "cost_detail": "forecast_cost",
    },
    "cash_flow": {
        "cashflow_kpis": "projected_cash_need_cr",
        "aging_waterfall": "amount",
        "cash_risk_table": "projected_cash_need_cr",
    },
    "executive_risk": {"risk_matrix": "stressed_forecast_cr"},
}
_REPORT_SCHEMA = (
    "dataset string, page string, row_count bigint, control_total decimal(38,2)"
)


def build_dashboard_datasets(
    ledgers: Ledgers, settings: Settings, intermediates: IntermediateTables
) -> dict[str, DataFrame]:
    """Build the datasets, aggregating by budget line once for both the cost and cash models."""
    contract_totals_df = totals.contract_totals(ledgers.contracts)
    line_totals_df = full_outer_join(
        [contract_totals_df, *cash.line_totals_with_cash(ledgers, settings)],
        BUDGET_LINE_KEY,
    )
    budget_df = ledgers.budget.drop("revision_reason").withColumn(
        "budgeted", F.lit(True)
    )
    line_totals_df = intermediates.store(
        budget_df.join(line_totals_df, BUDGET_LINE_KEY, "full")
    )
    line_costs_df = cost.cost_model(line_totals_df.filter("budgeted"), [])
    project_totals = [
        cost.sum_by_project(line_costs_df, ledgers.projects),
        cash.sum_by_project(line_totals_df, ledgers.projects),
    ]
    project_costs_df, project_cash_df = run_concurrently(
        line_totals_df.sparkSession, intermediates.store, project_totals
    )
    cash_needs_df = project_cash_df.select(
        "project_id", "projected_cash_need", "overdue_unpaid"
    )
    project_risk_df = risk.with_risk_tiers(
        project_costs_df.join(cash_needs_df, "project_id"), settings
    )
    return {
        "portfolio_kpis": dashboards.portfolio_kpis(project_costs_df),
        "budget_vs_forecast": dashboards.budget_vs_forecast(project_costs_df),
        "cost_by_category": dashboards.cost_by_category(line_costs_df),
        "contract_vs_budget": dashboards.contract_vs_budget(line_costs_df),
        "cost_detail": dashboards.cost_detail(line_costs_df),
        "cashflow_kpis": dashboards.cashflow_kpis(project_cash_df),
        "aging_waterfall": dashboards.aging_waterfall(ledgers, settings),
        "cash_risk_table": dashboards.cash_risk_table(project_cash_df, settings),
        "risk_matrix": dashboards.risk_matrix(project_risk_df),
    }


def refresh_dashboards(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Overwrite all nine datasets from a single ledger snapshot and return their control totals."""
    snapshot = warehouse.snapshot()
    page_by_dataset = {
        name: page
        for page, control_columns in PAGES.items()
        for name in control_columns
    }

    def write_dataset(name: str) -> tuple[Table, tuple]:
        observation = Observation()
        control_total = sum_or_zero(PAGES[page_by_dataset[name]][name])
        df = datasets[name].observe(
            observation, F.count("*").alias("rows"), control_total.alias("total")
        )
        table = warehouse.write(name, df)
        return table, (
            name,
            page_by_dataset[name],
            observation.get["rows"],
            observation.get["total"],
        )

    with IntermediateTables() as intermediates:
        datasets = build_dashboard_datasets(snapshot.ledgers(), settings, intermediates)
        tables, report_rows = zip(
            *run_concurrently(warehouse.spark, write_dataset, page_by_dataset)
        )
    snapshot.commit(dict(zip(page_by_dataset, tables)))
    return create_literal_df(warehouse.spark, report_rows, _REPORT_SCHEMA)
