"""Analyses of additional exam results, on their own and joined with candidate admission records."""
