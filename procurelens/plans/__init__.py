"""End-to-end jobs and named queries over a table folder."""
