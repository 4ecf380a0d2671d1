"""Feature encoding and tree ensembles: fitting, tuning, scoring and explaining."""
