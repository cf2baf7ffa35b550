"""Domain jobs: each function takes (spark, folder, **parameters) and returns a DataFrame."""
