"""Data quality checks for keys, payloads and scores, and reconciliation of tables with topics."""
