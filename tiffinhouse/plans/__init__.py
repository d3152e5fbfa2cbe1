"""Load plans: which rows each table reads per run, and the order in which tables are loaded."""
