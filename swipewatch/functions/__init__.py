"""Column expressions that are evaluated row by row in the JVM and do not trigger Spark jobs."""
