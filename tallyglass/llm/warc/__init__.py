"""WARC archives (ISO 28500): ``writing`` stores duplicate pages as revisits, and ``reading`` tolerates corruption."""
