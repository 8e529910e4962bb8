"""Reports as functions of (spark, tables_dir), each one lazy plan from the input tables."""
