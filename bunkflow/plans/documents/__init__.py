"""Denormalize the operational tables into six collections of nested documents."""
