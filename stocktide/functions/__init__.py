"""Column expressions for parsing cells, classifying order statuses and formatting values."""
