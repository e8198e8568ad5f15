"""Host activity jobs: date lists, monthly arrays of daily metrics, and traffic reports."""
