"""Generate synthetic operational tables of any size with referential integrity."""
