SELECT r.file_id, r.line_no, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS ingested_at, f.file_name AS source_file, '0.1.0' AS pipeline_version
FROM building_export_rows r LEFT JOIN export_files f USING (file_id)
