"""Text-corpus operators: scoring, cleaning, deduplication and packing of training documents."""
