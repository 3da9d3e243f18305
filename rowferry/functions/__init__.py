"""Column expressions for cleaning, casting and matching values. All of them run in the JVM."""
