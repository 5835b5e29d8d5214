"""Column expressions for values, shapes and map projections. All of them run in the JVM."""
