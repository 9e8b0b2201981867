"""Data quality reports on violations of the warehouse's declared constraints in the raw exports."""
