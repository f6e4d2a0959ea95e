"""Column expressions: built-in Spark SQL functions composed into the scalar
operations the analyses need.  All of them stay inside the JVM and whole-stage
code generation; none evaluates Python per row."""
