"""Column expressions.  Every function takes and returns ``Column`` objects, so
the work stays inside Spark's generated code."""
