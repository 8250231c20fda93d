SELECT file_id, line_no, CASE WHEN TRY_CAST(NULLIF(regexp_extract(regexp_replace(debut_des_travaux, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([0-9]+)(?:\.0+)?$', 1), '') AS INTEGER) BETWEEN 1600 AND 2030 THEN TRY_CAST(NULLIF(regexp_extract(regexp_replace(debut_des_travaux, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([0-9]+)(?:\.0+)?$', 1), '') AS INTEGER) END AS debut_travaux, CASE WHEN TRY_CAST(NULLIF(regexp_extract(regexp_replace(fin_des_travaux, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([0-9]+)(?:\.0+)?$', 1), '') AS INTEGER) BETWEEN 1600 AND 2030 THEN TRY_CAST(NULLIF(regexp_extract(regexp_replace(fin_des_travaux, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([0-9]+)(?:\.0+)?$', 1), '') AS INTEGER) END AS fin_travaux FROM building_export_rows
