"""Models trained on a table, its dependencies and human annotations."""
