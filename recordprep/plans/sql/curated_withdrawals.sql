SELECT c.building_id, c.nom_historique, c.arrondissement, c.updated_at, max(f.exported_at) AS last_exported_at
FROM curated_buildings c
LEFT JOIN building_export_rows r
  ON regexp_replace(r.identifiant_batiment, '^[\s\x{A0}\x{2000}-\x{200A}\x{202F}\x{3000}]+|[\s\x{A0}\x{2000}-\x{200A}\x{202F}\x{3000}]+$', '', 'g') = c.building_id
  AND c.building_id NOT IN ('', '0000-00-0000-00')
LEFT JOIN export_files f ON f.file_id = r.file_id
WHERE c.is_active
GROUP BY ALL
HAVING coalesce(max(f.exported_at) < TIMESTAMPTZ '2026-01-01 00:00:00+00', true)
