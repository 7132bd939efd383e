"""The jobs: each function takes (spark, tables_dir, ...) and returns a lazy DataFrame."""
