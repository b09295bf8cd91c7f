"""Brute-force DuckDB metrics for results that have no single reference SQL statement.

Each statement reads the query's ``result`` along with the input tables and returns one row.
"""

from __future__ import annotations

_ENRICHED_LINES_CTE = """
    shelved AS (
        SELECT * FROM order_products
        JOIN order_history USING (order_id) JOIN product_catalog USING (product_id)
        WHERE source_set = 'prior'
    )
"""
