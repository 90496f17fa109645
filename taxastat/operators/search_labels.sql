, blanked AS (
  SELECT CD_NOM, CD_REF, nullif(REGNE, '') AS REGNE, nullif(CLASSE, '') AS CLASSE, nullif(ORDRE, '') AS ORDRE,
    HABITAT, nullif(GROUP1_INPN, '') AS GROUP1_INPN, nullif(GROUP2_INPN, '') AS GROUP2_INPN,
    nullif(GROUP3_INPN, '') AS GROUP3_INPN, nullif(LB_NOM, '') AS LB_NOM, nullif(NOM_VERN, '') AS NOM_VERN
  FROM t_taxref
), grouped AS (
  SELECT *, CASE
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
  END AS Groupe FROM blanked
)
SELECT CD_NOM, CASE WHEN Groupe IS NULL OR Groupe = 'Flore' THEN LB_NOM
  ELSE coalesce(regexp_replace(split_part(NOM_VERN, ',', 1), '(?s)\s*\(.*\)', ''), ' -') || ' (' || LB_NOM || ')' END AS Nom
FROM grouped
