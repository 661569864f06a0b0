"""Table-level constraint checks, order reconciliation and data quality audits."""
