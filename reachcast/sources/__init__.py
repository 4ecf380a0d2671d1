"""Reading and writing: tables, CSV files, JSON requests, the run log and saved models."""
