"""Data quality checks for the operational tables and the warehouse tables derived from them."""
