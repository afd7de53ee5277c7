"""Training-data preparation: filters, deduplication, scoring, mixing and extraction of text."""
