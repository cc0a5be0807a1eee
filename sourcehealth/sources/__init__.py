"""Typed readers for the source table and the monitoring stores."""
