"""Column expressions shared by the jobs. Each returns a Spark ``Column``; nothing
here runs Python per row."""
