-- requires: checked_rows
SELECT ingest_id, ms, is_valid, reasons FROM checked_rows
