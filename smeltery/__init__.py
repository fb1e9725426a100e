"""Turn raw files, message streams and workbooks into tables and models with PySpark."""
