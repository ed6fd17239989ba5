"""Column expressions for text, dates, money and keys. All of them run inside the JVM."""
