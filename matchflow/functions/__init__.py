"""Column expressions over event fields. All of them run inside the JVM."""
