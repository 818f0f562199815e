"""Ingest sheets and workbooks into typed tables, quarantining invalid rows and recording an audit trail."""
