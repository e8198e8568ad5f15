"""Warehouse orchestration: ingestion, full builds and catch-up loads."""
