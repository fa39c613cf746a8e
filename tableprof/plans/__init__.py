"""Jobs of ``(spark, data_dir)`` over a folder of tables, and report building."""
