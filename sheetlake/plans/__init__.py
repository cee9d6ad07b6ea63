"""The jobs: each public function takes (spark, tables_root) and returns a DataFrame."""
