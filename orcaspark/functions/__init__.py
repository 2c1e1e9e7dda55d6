"""Column expressions: all evaluated in the JVM, inside whole-stage code generation."""
