WITH v AS (SELECT lower(translate(trim(regexp_replace(official_name, '[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '’–—', '''--')) AS k, min(district_id) AS district_id FROM district_names GROUP BY 1),
vn AS (SELECT v.k, v.district_id, d.official_name FROM v JOIN district_names d USING (district_id))
SELECT r.file_id, r.line_no, coalesce(vn.official_name, r.arrondissement) AS arrondissement, vn.district_id,
       CASE WHEN vn.district_id IS NULL THEN 'rejected' ELSE 'kept' END AS status
FROM building_export_rows r LEFT JOIN vn ON vn.k = lower(translate(trim(regexp_replace(r.arrondissement, '[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '’–—', '''--'))
