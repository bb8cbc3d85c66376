"""Plans for retail sales data, with one row per sale."""
