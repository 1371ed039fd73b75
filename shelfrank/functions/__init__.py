"""Column expressions. All run in the JVM except the dot product of long vectors."""
