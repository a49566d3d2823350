"""Column expressions composed of Spark's built-in functions, which run inside the JVM."""
