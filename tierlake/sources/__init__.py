"""Reading stores, lake files and SQL views."""
