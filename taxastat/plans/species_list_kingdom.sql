, scoped AS (
  SELECT * FROM t_bdc WHERE LB_ADM_TR IN ('France', 'France métropolitaine')
), lrn AS (
  SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS LRN,
    coalesce(string_agg(RQ_STATUT, ', ' ORDER BY ord) FILTER (WHERE RQ_STATUT <> ''), '') AS LRN_det
  FROM scoped WHERE LB_TYPE_STATUT = 'Liste rouge nationale' AND CLASSE <> 'Aves' GROUP BY CD_REF
), pn AS (
  SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS PN,
    coalesce(string_agg(RQ_STATUT, ', ' ORDER BY ord) FILTER (WHERE RQ_STATUT <> ''), '') AS PN_det
  FROM scoped WHERE LB_TYPE_STATUT = 'Protection nationale' GROUP BY CD_REF
), dh AS (
  SELECT c.CD_REF, c.DH, r.DH_det FROM
    (SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY first_ord) AS DH
     FROM (SELECT CD_REF, CODE_STATUT, min(ord) AS first_ord FROM scoped
           WHERE LB_TYPE_STATUT = 'Directive Habitat' GROUP BY CD_REF, CODE_STATUT) GROUP BY CD_REF) c
  JOIN (SELECT CD_REF, coalesce(string_agg(RQ_STATUT, ', ' ORDER BY ord) FILTER (WHERE RQ_STATUT <> ''), '') AS DH_det
        FROM scoped WHERE LB_TYPE_STATUT = 'Directive Habitat' GROUP BY CD_REF) r ON c.CD_REF = r.CD_REF
), do_ AS (
  SELECT c.CD_REF, c."DO", r.DO_det FROM
    (SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY first_ord) AS "DO"
     FROM (SELECT CD_REF, CODE_STATUT, min(ord) AS first_ord FROM scoped
           WHERE LB_TYPE_STATUT = 'Directive Oiseaux' GROUP BY CD_REF, CODE_STATUT) GROUP BY CD_REF) c
  JOIN (SELECT CD_REF, coalesce(string_agg(RQ_STATUT, ', ' ORDER BY ord) FILTER (WHERE RQ_STATUT <> ''), '') AS DO_det
        FROM scoped WHERE LB_TYPE_STATUT = 'Directive Oiseaux' GROUP BY CD_REF) r ON c.CD_REF = r.CD_REF
), n_n AS (
  SELECT CASE WHEN t.CD_NOM IS NOT NULL THEN t.CD_REF ELSE p.CD_REF END AS CD_REF,
    string_agg(coalesce(p.STATUT, 'NA'), ', ' ORDER BY p.ord) AS LRN_N,
    string_agg(coalesce(p.CRITERES, 'NA'), ', ' ORDER BY p.ord) AS LRN_N_det
  FROM t_lrnn p LEFT JOIN t_taxref t ON p.CD_REF = t.CD_NOM WHERE p.RANG <> 'POP' GROUP BY 1
), n_h AS (
  SELECT CASE WHEN t.CD_NOM IS NOT NULL THEN t.CD_REF ELSE p.CD_REF END AS CD_REF,
    string_agg(coalesce(p.STATUT, 'NA'), ', ' ORDER BY p.ord) AS LRN_H,
    string_agg(coalesce(p.CRITERES, 'NA'), ', ' ORDER BY p.ord) AS LRN_H_det
  FROM t_lrnh p LEFT JOIN t_taxref t ON p.CD_REF = t.CD_NOM WHERE p.RANG <> 'POP' GROUP BY 1
), n_p AS (
  SELECT CASE WHEN t.CD_NOM IS NOT NULL THEN t.CD_REF ELSE p.CD_REF END AS CD_REF,
    string_agg(coalesce(p.STATUT, 'NA'), ', ' ORDER BY p.ord) AS LRN_P,
    string_agg(coalesce(p.CRITERES, 'NA'), ', ' ORDER BY p.ord) AS LRN_P_det
  FROM t_lrnp p LEFT JOIN t_taxref t ON p.CD_REF = t.CD_NOM WHERE p.RANG <> 'POP' GROUP BY 1
), zh_ AS (
  SELECT DISTINCT CASE WHEN t.CD_NOM IS NOT NULL THEN t.CD_REF ELSE z.CD_REF END AS CD_REF, 'Oui' AS ZH
  FROM t_zh z LEFT JOIN t_taxref t ON z.CD_REF = t.CD_NOM
), taxa AS (
  SELECT * FROM t_taxref
  WHERE CD_NOM = CD_REF AND RANG IN ('FM', 'GN', 'ES', 'SSES', 'VAR', 'SVAR', 'FO')
    AND FR IN ('B', 'C', 'D', 'E', 'I', 'J', 'M', 'P', 'Q', 'S') AND REGNE = 'Plantae'
), wide AS (
  SELECT t.CD_REF, nullif(t.REGNE, '') AS REGNE, nullif(t.CLASSE, '') AS CLASSE, nullif(t.ORDRE, '') AS ORDRE,
    nullif(t.FAMILLE, '') AS FAMILLE, t.HABITAT, nullif(t.GROUP1_INPN, '') AS GROUP1_INPN,
    nullif(t.GROUP2_INPN, '') AS GROUP2_INPN, nullif(t.GROUP3_INPN, '') AS GROUP3_INPN,
    nullif(t.LB_NOM, '') AS LB_NOM, nullif(t.NOM_COMPLET, '') AS NOM_COMPLET, nullif(t.NOM_VERN, '') AS NOM_VERN,
    nullif(pn.PN, '') AS PN, nullif(pn.PN_det, '') AS PN_det, nullif(lrn.LRN, '') AS LRN,
    nullif(lrn.LRN_det, '') AS LRN_det, nullif(n_n.LRN_N, '') AS LRN_N, nullif(n_n.LRN_N_det, '') AS LRN_N_det,
    nullif(n_h.LRN_H, '') AS LRN_H, nullif(n_h.LRN_H_det, '') AS LRN_H_det, nullif(n_p.LRN_P, '') AS LRN_P,
    nullif(n_p.LRN_P_det, '') AS LRN_P_det, nullif(dh.DH, '') AS DH, nullif(dh.DH_det, '') AS DH_det,
    nullif(do_."DO", '') AS "DO", nullif(do_.DO_det, '') AS DO_det, zh_.ZH
  FROM taxa t
  LEFT JOIN lrn ON t.CD_REF = lrn.CD_REF LEFT JOIN pn ON t.CD_REF = pn.CD_REF
  LEFT JOIN dh ON t.CD_REF = dh.CD_REF LEFT JOIN do_ ON t.CD_REF = do_.CD_REF
  LEFT JOIN n_n ON t.CD_REF = n_n.CD_REF LEFT JOIN n_h ON t.CD_REF = n_h.CD_REF
  LEFT JOIN n_p ON t.CD_REF = n_p.CD_REF LEFT JOIN zh_ ON t.CD_REF = zh_.CD_REF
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
  END AS Groupe FROM wide
)
SELECT Groupe,
  CASE WHEN Groupe = 'Flore' THEN LB_NOM
    ELSE coalesce(regexp_replace(split_part(NOM_VERN, ',', 1), '(?s)\s*\(.*\)', ''), ' -') || ' (' || LB_NOM || ')'
  END AS Nom,
  CD_REF, LB_NOM, NOM_COMPLET, NOM_VERN, CLASSE, ORDRE, FAMILLE, PN, PN_det, LRN, LRN_det, LRN_N, LRN_N_det,
  LRN_H, LRN_H_det, LRN_P, LRN_P_det, DH, DH_det, "DO", DO_det, ZH
FROM grouped WHERE Groupe IS NOT NULL
