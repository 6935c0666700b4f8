"""Plans: the library's queries and jobs, each a function of (SparkSession, tables folder)."""
