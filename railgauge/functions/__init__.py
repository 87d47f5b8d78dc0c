"""Column expressions shared by the operators. All are built-in, so they run inside the JVM."""
