"""Analyses of daily case counts from multiple sites, with late, duplicate and revised reports."""
