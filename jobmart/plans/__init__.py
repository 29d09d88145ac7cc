"""Jobs: each reads a folder of tables and returns the job's result as a DataFrame."""
