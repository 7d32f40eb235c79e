"""Analytics plans: dashboards, balances, trades, reconciliation, graphs and models."""
