"""Jobs on the payment tables: ingest, quality, alerts, reports and lookups."""
