"""Reusable column expressions. Every function returns a ``Column`` built from
``pyspark.sql.functions`` so that it runs inside the JVM and whole-stage codegen."""
