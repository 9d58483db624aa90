"""Column expressions shared by the catalogue jobs."""
