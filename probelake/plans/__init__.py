"""Jobs that maintain tables: incident processing, roll-up refresh, history ingest and repairs."""
