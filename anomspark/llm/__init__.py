"""Training-data jobs over document, page and vector tables: cleaning, deduplication, tokenising and packing."""
