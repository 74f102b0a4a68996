"""Column expressions: type conversions and field parsers, all JVM-side."""
