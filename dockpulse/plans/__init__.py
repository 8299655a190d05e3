"""Jobs: each function takes a SparkSession and the folder holding the landed
tables, reads what it needs, writes the tables the job publishes, and returns
its result as a DataFrame."""
