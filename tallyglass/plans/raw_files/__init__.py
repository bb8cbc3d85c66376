"""Plans for raw data files in six formats, ingested as unparsed lines."""
