"""End-to-end batch jobs. Each public ``name(spark, tables_dir)`` function reads a tables
folder and returns the lazy result DataFrame of one report."""
