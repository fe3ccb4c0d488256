"""Operators that turn crawled text into training data: extraction, filtering, deduplication,
privacy, mixing and packing."""
