"""Tests for the text preparation operators and the corpus pipeline."""
