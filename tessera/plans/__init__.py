"""Jobs over a folder of tables: each ``(spark, folder)`` function reads the
tables it needs and returns a lazy DataFrame of its result."""
