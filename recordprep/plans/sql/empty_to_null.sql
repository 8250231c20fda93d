SELECT file_id, line_no, NULLIF(identifiant_batiment, '') AS identifiant_batiment, NULLIF(nom_historique, '') AS nom_historique, NULLIF(typologie, '') AS typologie, NULLIF(no_civique, '') AS no_civique, NULLIF(civique_max, '') AS civique_max, NULLIF(type_de_voie, '') AS type_de_voie, NULLIF(voie, '') AS voie, NULLIF(est_ouest, '') AS est_ouest, NULLIF(arrondissement, '') AS arrondissement, NULLIF(debut_des_travaux, '') AS debut_des_travaux, NULLIF(fin_des_travaux, '') AS fin_des_travaux, NULLIF(historique_sommaire, '') AS historique_sommaire, NULLIF(lien, '') AS lien, NULLIF(centro_x, '') AS centro_x, NULLIF(centro_y, '') AS centro_y FROM building_export_rows
