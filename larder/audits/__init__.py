"""Data quality reports for new loads and historical data. Audits do not write any tables."""
