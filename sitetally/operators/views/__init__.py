"""The nine analytical views: ledger totals, the unified cost model, cash, aging and risk."""
