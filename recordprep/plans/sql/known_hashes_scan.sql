SELECT DISTINCT record_hash FROM ingested_records WHERE record_hash IS NOT NULL
