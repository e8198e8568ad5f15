"""Event log jobs: the fact table, sessionization, late-arrival reporting and bot detection."""
