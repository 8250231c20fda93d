SELECT file_id, line_no, CASE WHEN regexp_replace(lower(regexp_replace(est_ouest, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '\.$', '') IN ('e','est') THEN 'Est' WHEN regexp_replace(lower(regexp_replace(est_ouest, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '\.$', '') IN ('o','ouest') THEN 'Ouest' ELSE est_ouest END AS est_ouest FROM building_export_rows
