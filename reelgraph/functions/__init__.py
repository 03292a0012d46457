"""Column expressions shared by the queries; all are built-in Spark functions,
so they stay inside whole-stage code generation."""
