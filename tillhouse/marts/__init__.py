"""Gold-layer revenue marts and the dashboard metrics derived from them."""
