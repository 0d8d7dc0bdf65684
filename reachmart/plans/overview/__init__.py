"""Cross-platform pipelines: the full warehouse build, data quality audits and dashboard metrics."""
