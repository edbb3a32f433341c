"""Column-expression builders.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the work stays in the JVM and inside whole-stage code generation
where Spark supports it.
"""
