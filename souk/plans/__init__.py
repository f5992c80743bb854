"""Composed pipelines: cleaning, star schema, KPI marts, analytics, quality, models."""
