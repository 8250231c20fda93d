WITH hashed AS (
  SELECT *,
    sha256('{' || '"arrondissement": ' || coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(arrondissement)::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f'), 'null')
      || ', "centro_x": ' || coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(centro_x)::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f'), 'null')
      || ', "centro_y": ' || coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(centro_y)::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f'), 'null')
      || ', "civique_max": ' || coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(civique_max)::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f'), 'null')
      || ', "debut_des_travaux": ' || coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(debut_des_travaux)::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f'), 'null')
      || ', "est_ouest": ' || coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(est_ouest)::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f'), 'null')
      || ', "fin_des_travaux": ' || coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(fin_des_travaux)::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f'), 'null')
      || ', "historique_sommaire": ' || coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(historique_sommaire)::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f'), 'null')
      || ', "identifiant_batiment": ' || coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(identifiant_batiment)::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f'), 'null')
      || ', "lien": ' || coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(lien)::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f'), 'null')
      || ', "no_civique": ' || coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(no_civique)::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f'), 'null')
      || ', "nom_historique": ' || coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(nom_historique)::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f'), 'null')
      || ', "type_de_voie": ' || coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(type_de_voie)::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f'), 'null')
      || ', "typologie": ' || coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(typologie)::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f'), 'null')
      || ', "voie": ' || coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(voie)::VARCHAR, '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'), '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'), '\u001F', '\u001f'), 'null') || '}') AS record_hash
  FROM building_export_rows
),
r AS (
  SELECT CASE WHEN regexp_replace(h.identifiant_batiment, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') NOT IN ('', '0000-00-0000-00') THEN regexp_replace(h.identifiant_batiment, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS building_id, h.file_id, h.line_no, h.record_hash, f.exported_at
  FROM hashed h LEFT JOIN export_files f USING (file_id) WHERE CASE WHEN regexp_replace(h.identifiant_batiment, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') NOT IN ('', '0000-00-0000-00') THEN regexp_replace(h.identifiant_batiment, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END IS NOT NULL
),
s AS (
  SELECT *, CASE WHEN lag(record_hash) OVER w IS DISTINCT FROM record_hash THEN 1 ELSE 0 END AS start
  FROM r WINDOW w AS (PARTITION BY building_id ORDER BY exported_at, file_id, line_no)
),
n AS (
  SELECT *, sum(start) OVER (PARTITION BY building_id ORDER BY exported_at, file_id, line_no ROWS UNBOUNDED PRECEDING) AS v
  FROM s
),
versions AS (
  SELECT building_id, v, arg_min_null(record_hash, (exported_at, file_id, line_no)) AS record_hash,
         min(exported_at) AS valid_from, count(*) AS n_rows
  FROM n GROUP BY building_id, v
)
SELECT building_id, record_hash, valid_from, lead(valid_from) OVER (PARTITION BY building_id ORDER BY v) AS valid_to,
       lead(valid_from) OVER (PARTITION BY building_id ORDER BY v) IS NULL AS is_current, n_rows
FROM versions
