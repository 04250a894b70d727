"""Column expressions for parsing manually entered values. All run in the JVM, and none fail on malformed input."""
