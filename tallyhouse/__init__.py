"""Dimensional and fact data modelling on PySpark.

``functions``  column expressions: tiers, bitmaps, maps, strict text parsing.
``operators``  storage-agnostic DataFrame transformations.
``sources``    schema definitions, readers, and warehouse tables.
``plans``      batch jobs and reports, grouped by subject area.
``streaming``  streaming jobs that keep tables up to date.
"""

__version__ = "0.1.0"
