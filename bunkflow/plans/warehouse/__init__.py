"""Load, maintain and report on the dimensional warehouse, which has eight dimensions and three fact tables."""
