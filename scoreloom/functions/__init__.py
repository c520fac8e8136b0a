"""Column expressions built from native Spark functions, so they run inside the JVM."""
