SELECT file_id, line_no, lower(type_de_voie) AS type_de_voie FROM building_export_rows
