"""Data modelling patterns as DataFrame transformations, parameterized by keys, columns and periods."""
