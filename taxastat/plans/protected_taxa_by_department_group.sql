, published AS (
  SELECT CD_REF, CASE
    WHEN REGNE = 'Plantae' THEN 'Flore'
    WHEN ORDRE = 'Orthoptera' THEN 'Orthoptères'
    WHEN CLASSE = 'Mammalia' AND ORDRE <> 'Chiroptera' AND (HABITAT = 3 OR HABITAT = 8) THEN 'Mammifères'
    WHEN ORDRE = 'Coleoptera' THEN 'Coléoptères'
    WHEN ORDRE = 'Odonata' THEN 'Odonates'
    WHEN CLASSE = 'Amphibia' THEN 'Amphibiens'
    WHEN CLASSE = 'Aves' THEN 'Avifaune'
    WHEN GROUP2_INPN = 'Reptiles' THEN 'Reptiles'
    WHEN ORDRE = 'Lepidoptera' THEN 'Lépidoptères'
    WHEN ORDRE = 'Chiroptera' THEN 'Chiroptères'
    WHEN REGNE = 'Fungi' THEN 'Fonge'
    WHEN GROUP2_INPN = 'Poissons' THEN 'Poissons'
    WHEN GROUP1_INPN = 'Mollusques' THEN 'Mollusques'
    WHEN GROUP2_INPN = 'Crustacés' THEN 'Crustacés'
    WHEN GROUP3_INPN = 'Araignées' THEN 'Araignées'
    WHEN ORDRE = 'Ephemeroptera' THEN 'Ephémères'
  END AS Groupe
  FROM (SELECT CD_REF, nullif(REGNE, '') AS REGNE, nullif(CLASSE, '') AS CLASSE, nullif(ORDRE, '') AS ORDRE,
          HABITAT, nullif(GROUP1_INPN, '') AS GROUP1_INPN, nullif(GROUP2_INPN, '') AS GROUP2_INPN,
          nullif(GROUP3_INPN, '') AS GROUP3_INPN
        FROM t_taxref
        WHERE CD_NOM = CD_REF AND RANG IN ('FM', 'GN', 'ES', 'SSES', 'VAR', 'SVAR', 'FO')
          AND FR IN ('B', 'C', 'D', 'E', 'I', 'J', 'M', 'P', 'Q', 'S'))
), protected AS (
  SELECT DISTINCT LB_ADM_TR AS dep, CD_REF FROM t_bdc
  WHERE LB_TYPE_STATUT = 'Protection départementale'
    AND LB_ADM_TR IN (SELECT dep FROM t_dep WHERE dep IS NOT NULL AND dep <> '')
)
SELECT pr.dep, p.Groupe, count(*) AS n_taxa
FROM protected pr JOIN published p ON pr.CD_REF = p.CD_REF
WHERE p.Groupe IS NOT NULL
GROUP BY pr.dep, p.Groupe
