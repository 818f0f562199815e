"""Reports for end users and downstream systems: the order summary, stock reports and workbooks."""
