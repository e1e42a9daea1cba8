"""Column expressions for JSON, timestamps, numbers and strings. All of them run inside the JVM."""
