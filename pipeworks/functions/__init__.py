"""Column expressions. All run in the JVM, return null for invalid values and ignore the session time zone."""
