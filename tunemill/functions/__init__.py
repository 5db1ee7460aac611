"""Column expressions. All of them are built from Spark functions and run in the JVM."""
