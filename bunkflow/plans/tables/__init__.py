"""Jobs that list, look up, modify and copy individual operational tables."""
