"""Column expressions for scoring, binning, UTC dates and times, constraints and JSON payloads."""
