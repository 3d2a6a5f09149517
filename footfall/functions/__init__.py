"""Column builders: native Spark expressions applied to whole tables or streams."""
