"""Data quality reports on the messages behind the published totals."""
