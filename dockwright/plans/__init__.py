"""End-to-end loads: one day, a range of days, and the mart refresh."""
