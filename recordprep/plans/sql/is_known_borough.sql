SELECT r.file_id, r.line_no, coalesce(r.arrondissement IN (SELECT official_name FROM district_names), false) AS known
FROM building_export_rows r
