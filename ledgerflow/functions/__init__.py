"""Column builders: native Spark expressions applied across whole tables."""
