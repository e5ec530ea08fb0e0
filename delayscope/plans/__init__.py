"""Named jobs: each takes (spark, tables_dir, ...) and returns a DataFrame.

`tables_dir` is a folder holding the Parquet tables (order_items.parquet,
order_events.parquet, risk_predictions.parquet, risk_windows.parquet,
delivery_outcomes.parquet, order_scenarios.parquet). Modules whose jobs have an
exact answer carry it as DuckDB SQL constants (`*_SQL`) over views named like
the tables, used by the test suite.
"""
