"""Exception rules, the violation summary and the exception log."""
