"""Jobs over a folder of landed tables: each takes (spark, tables_root) and returns a DataFrame."""
