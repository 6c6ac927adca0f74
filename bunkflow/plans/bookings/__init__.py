"""Booking jobs: admit requests, reassign conflicting bookings, and match bookings to stays."""
