, taxa AS (
  SELECT nullif(REGNE, '') AS REGNE, nullif(CLASSE, '') AS CLASSE, nullif(ORDRE, '') AS ORDRE, HABITAT,
    nullif(GROUP1_INPN, '') AS G1, nullif(GROUP2_INPN, '') AS G2, nullif(GROUP3_INPN, '') AS G3
  FROM t_taxref
  WHERE CD_NOM = CD_REF AND RANG IN ('FM', 'GN', 'ES', 'SSES', 'VAR', 'SVAR', 'FO')
    AND FR IN ('B', 'C', 'D', 'E', 'I', 'J', 'M', 'P', 'Q', 'S')
)
SELECT REGNE, CLASSE, ORDRE, count(*) AS n_taxa FROM taxa
WHERE NOT coalesce(REGNE = 'Plantae' OR ORDRE = 'Orthoptera'
    OR (CLASSE = 'Mammalia' AND ORDRE <> 'Chiroptera' AND (HABITAT = 3 OR HABITAT = 8))
    OR ORDRE = 'Coleoptera' OR ORDRE = 'Odonata' OR CLASSE = 'Amphibia' OR CLASSE = 'Aves'
    OR G2 = 'Reptiles' OR ORDRE = 'Lepidoptera' OR ORDRE = 'Chiroptera' OR REGNE = 'Fungi'
    OR G2 = 'Poissons' OR G1 = 'Mollusques' OR G2 = 'Crustacés' OR G3 = 'Araignées'
    OR ORDRE = 'Ephemeroptera', false)
GROUP BY REGNE, CLASSE, ORDRE
