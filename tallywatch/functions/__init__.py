"""Column expressions for money, time and the JSON message format. All run inside the JVM."""
