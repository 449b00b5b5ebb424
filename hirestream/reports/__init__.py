"""Read-only reports on positions, candidates and applications."""
