"""Spark jobs that turn raw vehicle-tracker records into a star schema and KPI tables."""
