"""Data sources and sinks: landed JSON, raw tables, CSV and relational databases."""
