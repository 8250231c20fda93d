SELECT file_id, arrondissement, count(*) AS n_rows, count(DISTINCT nom_historique) AS n_distinct_names
FROM building_export_rows WHERE CASE WHEN regexp_replace(identifiant_batiment, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') NOT IN ('', '0000-00-0000-00') THEN regexp_replace(identifiant_batiment, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END IS NULL
GROUP BY file_id, arrondissement
