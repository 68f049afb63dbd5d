"""Jobs over the landed tables. Each public job takes (spark, tables_dir, ...) and returns a DataFrame."""
