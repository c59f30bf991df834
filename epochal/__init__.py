"""Analytics and table jobs over effective-dated HR tables and a course database, on Spark."""
