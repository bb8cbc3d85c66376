"""Cleaning and reshaping of clinic pulse readings, from raw wide records to a tidy table."""
