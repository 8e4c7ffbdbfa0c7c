"""Training-data preparation: deduplication, filtering, scans, archives, mixing, packing and search."""
