"""End-to-end jobs and one callable per named query."""
