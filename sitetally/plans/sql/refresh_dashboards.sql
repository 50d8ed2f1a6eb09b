-- The control totals of the nine dashboard datasets.
-- uses: portfolio_kpis, budget_vs_forecast, cost_by_category, contract_vs_budget, cost_detail
-- uses: cashflow_kpis, aging_waterfall, cash_risk_table, risk_matrix
SELECT dataset, page, row_count, ifnull(amount, 0) AS control_total
FROM (
    SELECT 'portfolio_kpis', 'portfolio_overview', count(*), sum(forecast_cost_cr)
    FROM portfolio_kpis
    UNION ALL
    SELECT 'budget_vs_forecast', 'portfolio_overview', count(*), sum(variance_cr)
    FROM budget_vs_forecast
    UNION ALL
    SELECT 'cost_by_category', 'portfolio_overview', count(*), sum(forecast_cost_cr)
    FROM cost_by_category
    UNION ALL
    SELECT 'contract_vs_budget', 'financial_control', count(*), sum(total_contract)
    FROM contract_vs_budget
    UNION ALL
    SELECT 'cost_detail', 'financial_control', count(*), sum(forecast_cost)
    FROM cost_detail
    UNION ALL
    SELECT 'cashflow_kpis', 'cash_flow', count(*), sum(projected_cash_need_cr)
    FROM cashflow_kpis
    UNION ALL
    SELECT 'aging_waterfall', 'cash_flow', count(*), sum(amount)
    FROM aging_waterfall
    UNION ALL
    SELECT 'cash_risk_table', 'cash_flow', count(*), sum(projected_cash_need_cr)
    FROM cash_risk_table
    UNION ALL
    SELECT 'risk_matrix', 'executive_risk', count(*), sum(stressed_forecast_cr)
    FROM risk_matrix
) AS totals (dataset, page, row_count, amount)
