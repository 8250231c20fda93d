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
e AS (SELECT record_hash, count(*) AS times_exported FROM hashed GROUP BY 1),
s AS (SELECT record_hash, count(*) AS times_stored FROM ingested_records GROUP BY 1),
j AS (SELECT coalesce(e.record_hash, s.record_hash) AS record_hash, coalesce(s.times_stored, 0) AS times_stored,
             coalesce(e.times_exported, 0) AS times_exported FROM e FULL OUTER JOIN s ON e.record_hash = s.record_hash)
SELECT record_hash, times_stored, times_exported,
       CASE WHEN times_exported = 0 THEN 'orphan' WHEN times_stored = 0 THEN 'unstored'
            WHEN times_stored > 1 THEN 'duplicate_store' ELSE 'ok' END AS status
FROM j
