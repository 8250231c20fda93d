WITH late AS (
  SELECT f.file_id, EXISTS (SELECT 1 FROM export_files g WHERE g.exported_at > f.exported_at AND g.landed_at < f.landed_at) AS is_late
  FROM export_files f
),
c AS (SELECT file_id, count(*) AS actual_rows, count(DISTINCT line_no) AS distinct_lines FROM building_export_rows GROUP BY 1)
SELECT f.file_id, f.file_name, coalesce(c.actual_rows, 0) AS actual_rows, coalesce(c.distinct_lines, 0) AS distinct_lines,
       coalesce(c.actual_rows, 0) - coalesce(c.distinct_lines, 0) AS repeated_rows,
       coalesce(f.declared_rows IS NOT NULL AND f.declared_rows <> coalesce(c.distinct_lines, 0), false) AS count_mismatch,
       (epoch_us(f.landed_at) - epoch_us(f.exported_at)) / 3600000000.0 AS lag_hours,
       l.is_late
FROM export_files f LEFT JOIN c USING (file_id) LEFT JOIN late l USING (file_id)
