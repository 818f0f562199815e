"""Data quality checks on load and projection inputs: sheets, workbooks, the product master and order lines."""
