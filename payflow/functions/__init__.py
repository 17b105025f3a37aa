"""Column expressions for time, money, statuses and JSON text. All run natively in the JVM."""
