"""End-to-end jobs that take a data folder and return a DataFrame."""
