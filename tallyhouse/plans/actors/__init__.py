"""Film data jobs: the cumulative actors dimension, its SCD Type 2 history, and the reports built on them."""
