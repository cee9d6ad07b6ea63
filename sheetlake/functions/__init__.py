"""Column expressions and small helpers shared by the jobs: cell rendering, naming, text."""
