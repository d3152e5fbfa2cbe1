"""Column expressions for money, timestamps and JSON. All run natively in the JVM."""
