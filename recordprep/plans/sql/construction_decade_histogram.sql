WITH r AS (
  SELECT CASE WHEN regexp_replace(identifiant_batiment, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') NOT IN ('', '0000-00-0000-00') THEN regexp_replace(identifiant_batiment, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS building_id,
         arg_max_null(CASE WHEN TRY_CAST(NULLIF(regexp_extract(regexp_replace(debut_des_travaux, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([0-9]+)(?:\.0+)?$', 1), '') AS INTEGER) BETWEEN 1600 AND 2030 THEN TRY_CAST(NULLIF(regexp_extract(regexp_replace(debut_des_travaux, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([0-9]+)(?:\.0+)?$', 1), '') AS INTEGER) END, (file_id, line_no)) AS y, arg_max_null(typologie, (file_id, line_no)) AS typologie
  FROM building_export_rows WHERE CASE WHEN regexp_replace(identifiant_batiment, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') NOT IN ('', '0000-00-0000-00') THEN regexp_replace(identifiant_batiment, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END IS NOT NULL GROUP BY 1
)
SELECT (10 * floor(y / 10))::INTEGER AS decade, typologie, count(*) AS n_buildings FROM r WHERE y IS NOT NULL GROUP BY 1, 2
