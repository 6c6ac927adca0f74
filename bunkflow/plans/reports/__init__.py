"""The eleven front desk reports and their export job."""
