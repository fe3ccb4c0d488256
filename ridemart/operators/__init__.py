"""Reusable DataFrame operators: lookups, deduplication, measures, histograms, sequences, graphs, spatial search."""
