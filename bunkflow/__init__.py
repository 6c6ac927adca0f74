"""Spark jobs for hostel chain data: reporting, table updates, warehouse loads, document migration and data generation."""

__version__ = "0.1.0"
