"""``Column -> Column`` helpers. All use built-in Spark expressions and do not trigger a job."""
