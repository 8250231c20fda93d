WITH docs AS (
  SELECT building_id, regexp_extract_all(strip_accents(lower(nom_historique || ' ' || text)), '[\p{L}\p{N}]+') AS terms
  FROM curated_buildings WHERE is_active
), totals AS (SELECT count(*) AS n_docs, avg(len(terms)) AS mean FROM docs
), found AS (
  SELECT term, building_id, length, count(*) AS f
  FROM (SELECT building_id, len(terms) AS length, unnest(terms) AS term FROM docs) GROUP BY ALL
)
SELECT term, building_id, f AS occurrences,
  ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * length / mean)) AS weight
FROM found JOIN (SELECT term, count(*) AS n FROM found GROUP BY term) USING (term), totals
