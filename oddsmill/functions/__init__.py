"""Column expressions for JSON, timestamps and ladders. All run in the JVM, without Python UDFs."""
