"""Dashboard datasets and management reports built from a directory of `stg_*` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sitetally.operators.reports import (
    dashboards,
    payables,
    performance,
    portfolio,
    schedules,
)
from sitetally.operators.rules.commercial import commercial_rules
from sitetally.operators.rules.summary import exception_log
from sitetally.operators.views.cash import project_cash
from sitetally.operators.views.cost import project_costs, unified_cost
from sitetally.operators.views.risk import (
    with_risk_tiers,
    project_positions,
    project_risk,
)
from sitetally.settings import JUNE_CLOSE, Settings
from sitetally.sources.tables import read_site_table, read_staged_ledgers


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's total budget, forecast and variance."""
    return dashboards.portfolio_kpis(
        project_costs(read_staged_ledgers(spark, data_dir))
    )


def budget_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each project's budget with its forecast."""
    return dashboards.budget_vs_forecast(
        project_costs(read_staged_ledgers(spark, data_dir))
    )


def cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cost category's share of the total forecast."""
    return dashboards.cost_by_category(
        unified_cost(read_staged_ledgers(spark, data_dir))
    )


def contract_vs_budget(
    spark: SparkSession,
    data_dir: str,
    projects: Sequence[str] | None = None,
    cost_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Compare contracted value with budget per cost code, after applying the optional filters."""
    lines = unified_cost(read_staged_ledgers(spark, data_dir))
    return dashboards.contract_vs_budget(
        dashboards.filter_lines(lines, projects, cost_codes)
    )


def cost_detail(
    spark: SparkSession,
    data_dir: str,
    projects: Sequence[str] | None = None,
    cost_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Return the key amounts per budget line, optionally filtered by project and cost code."""
    lines = unified_cost(read_staged_ledgers(spark, data_dir))
    return dashboards.cost_detail(dashboards.filter_lines(lines, projects, cost_codes))


def cashflow_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return the portfolio's cash spent, unpaid and overdue amounts, and projected cash need."""
    return dashboards.cashflow_kpis(
        project_cash(read_staged_ledgers(spark, data_dir), settings)
    )


def aging_waterfall(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return unpaid amounts per aging bucket, with a running total."""
    return dashboards.aging_waterfall(read_staged_ledgers(spark, data_dir), settings)


def cash_risk_table(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return each project's projected cash need and cash risk tier."""
    positions = project_cash(read_staged_ledgers(spark, data_dir), settings)
    return dashboards.cash_risk_table(positions, settings)


def risk_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return each project's variance and projected cash need for the risk matrix."""
    return dashboards.risk_matrix(
        project_risk(read_staged_ledgers(spark, data_dir), settings)
    )


def exposure_by_project(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return each project's exposure under the commercial rules and its combined risk tier."""
    ledgers = read_staged_ledgers(spark, data_dir)
    log_df = exception_log(ledgers, settings, commercial_rules(settings))
    return portfolio.exposure_by_project(
        log_df, ledgers.projects, project_risk(ledgers, settings)
    )


def portfolio_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Aggregate the portfolio by location and project type, with subtotals."""
    positions = project_positions(read_staged_ledgers(spark, data_dir), settings)
    return portfolio.portfolio_rollup(with_risk_tiers(positions, settings))


def stress_scenarios(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return each project's forecast and risk tier under cost increases of 5%, 10% and 20%."""
    risk_df = project_risk(read_staged_ledgers(spark, data_dir), settings)
    return portfolio.stress_scenarios(risk_df, settings)


def vendor_aging(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return each vendor's outstanding balance by aging bucket."""
    return payables.vendor_aging(read_staged_ledgers(spark, data_dir), settings)


def month_end_aging_history(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return each project's invoice aging at the last twelve month ends."""
    return payables.month_end_aging_history(
        read_staged_ledgers(spark, data_dir), settings
    )


def monthly_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's monthly ordered, invoiced and paid amounts, with running totals."""
    return schedules.monthly_cost_curve(read_staged_ledgers(spark, data_dir))


def accrual_roll_forward(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Roll each project's accrual balance forward over the last twelve months."""
    return schedules.accrual_roll_forward(
        read_staged_ledgers(spark, data_dir).accruals, settings
    )


def cash_need_schedule(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return each project's projected cash need by due month."""
    return schedules.cash_need_schedule(read_staged_ledgers(spark, data_dir), settings)


def earned_value(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Compute each project's earned value metrics from `line_baselines` and `line_progress`."""
    site_tables = (
        read_site_table(spark, data_dir, name)
        for name in ("line_baselines", "line_progress")
    )
    return performance.earned_value(
        read_staged_ledgers(spark, data_dir), *site_tables, settings
    )


def contract_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's ordered, invoiced, paid and remaining amounts."""
    return performance.contract_account(read_staged_ledgers(spark, data_dir))
