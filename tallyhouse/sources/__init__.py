"""Readers and writers for raw tables, text deliveries, JSON and warehouse tables."""
