"""Column expressions composed only of built-in Spark functions, which run in the JVM."""
