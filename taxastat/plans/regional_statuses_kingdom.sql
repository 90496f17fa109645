, pr AS (
  SELECT b.REGION, x.CD_REF,
    string_agg(coalesce(x.CODE_STATUT, 'NA'), ', ' ORDER BY x.ord) AS PR,
    coalesce(string_agg(x.RQ_STATUT, ', ' ORDER BY x.ord) FILTER (WHERE x.RQ_STATUT <> ''), '') AS PR_det
  FROM t_bdc x JOIN bridge b ON x.LB_ADM_TR = b.territory AND NOT b.is_department
  WHERE x.LB_TYPE_STATUT = 'Protection régionale' AND x.REGNE = 'Plantae'
  GROUP BY b.REGION, x.CD_REF
), lrr AS (
  SELECT b.REGION, x.CD_REF,
    string_agg(coalesce(x.CODE_STATUT, 'NA'), ', ' ORDER BY x.ord) AS LRR,
    coalesce(string_agg(x.RQ_STATUT, ', ' ORDER BY x.ord) FILTER (WHERE x.RQ_STATUT <> ''), '') AS LRR_det
  FROM t_bdc x JOIN bridge b ON x.LB_ADM_TR = b.territory AND NOT b.is_department
  WHERE x.LB_TYPE_STATUT = 'Liste rouge régionale' AND x.CLASSE <> 'Aves' AND x.REGNE = 'Plantae'
  GROUP BY b.REGION, x.CD_REF
), patch AS (
  SELECT 'lrr_paca' AS source, ord,
    CASE WHEN regexp_full_match(trim(CD_NOM, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+')
           THEN TRY_CAST(trim(CD_NOM, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS BIGINT)
         WHEN isfinite(TRY_CAST(trim(CD_NOM, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE))
           AND TRY_CAST(trim(CD_NOM, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)
             = floor(TRY_CAST(trim(CD_NOM, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE))
           THEN CAST(TRY_CAST(trim(CD_NOM, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) AS BIGINT)
    END AS id, LRR_N, LRR_N_det, LRR_H, LRR_H_det, LRR_P, LRR_P_det
  FROM t_paca
  UNION ALL
  SELECT 'lrr_aura', ord, CD_NOM, LRR_N, LRR_N_det, LRR_H, LRR_H_det, LRR_P, LRR_P_det FROM t_aura
), season AS (
  SELECT ro.REGION, t.CD_REF, p.LRR_N, p.LRR_N_det, p.LRR_H, p.LRR_H_det, p.LRR_P, p.LRR_P_det
  FROM patch p JOIN routing ro ON p.source = ro.source LEFT JOIN t_taxref t ON p.id = t.CD_NOM
  UNION ALL
  SELECT b.REGION, x.CD_REF,
    string_agg(coalesce(x.CODE_STATUT, 'NA'), ', ' ORDER BY x.ord),
    coalesce(string_agg(x.RQ_STATUT, ', ' ORDER BY x.ord) FILTER (WHERE x.RQ_STATUT <> ''), ''), '', '', '', ''
  FROM t_bdc x JOIN bridge b ON x.LB_ADM_TR = b.territory AND NOT b.is_department AND b.source = 'bdc'
  WHERE x.LB_TYPE_STATUT = 'Liste rouge régionale' AND x.REGNE = 'Plantae'
  GROUP BY b.REGION, x.CD_REF
), pd_rows AS (
  SELECT d.anc_reg AS REGION, x.* FROM t_bdc x JOIN t_dep d ON x.LB_ADM_TR = d.dep
  WHERE x.LB_TYPE_STATUT = 'Protection départementale' AND d.anc_reg IS NOT NULL AND d.anc_reg <> ''
), per_dep AS (
  SELECT REGION, LB_ADM_TR, CD_REF, count(*) AS n,
    LB_ADM_TR || ' : ' || string_agg(coalesce(CODE_STATUT, 'NA'), ' , ' ORDER BY ord) AS entry,
    coalesce(string_agg(RQ_STATUT, ', ' ORDER BY ord) FILTER (WHERE RQ_STATUT <> ''), '') AS det
  FROM pd_rows GROUP BY REGION, LB_ADM_TR, CD_REF
), pd AS (
  SELECT REGION, CD_REF,
    string_agg(entry, ', ' ORDER BY LB_ADM_TR, k) AS PD,
    coalesce(string_agg(det, ', ' ORDER BY LB_ADM_TR, k) FILTER (WHERE det <> ''), '') AS PD_det
  FROM (SELECT REGION, LB_ADM_TR, CD_REF, entry, det, unnest(range(n)) AS k FROM per_dep)
  GROUP BY REGION, CD_REF
), z_rows AS (
  SELECT b.REGION, x.* FROM t_bdc x JOIN bridge b ON x.LB_ADM_TR = b.territory
  WHERE x.LB_TYPE_STATUT = 'ZNIEFF Déterminantes'
), z_det AS (
  SELECT REGION, CD_REF, string_agg(RQ_STATUT, ' ; ' ORDER BY first_ord) AS d
  FROM (SELECT REGION, CD_REF, RQ_STATUT, min(ord) AS first_ord FROM z_rows WHERE RQ_STATUT <> ''
        GROUP BY REGION, CD_REF, RQ_STATUT)
  GROUP BY REGION, CD_REF
), z AS (
  SELECT k.REGION, k.CD_REF, 'Oui' AS ZNIEFF, coalesce(z_det.d, '') AS ZNIEFF_det
  FROM (SELECT DISTINCT REGION, CD_REF FROM z_rows) k
  LEFT JOIN z_det ON k.REGION = z_det.REGION AND k.CD_REF = z_det.CD_REF
), j1 AS (
  SELECT coalesce(a.REGION, b.REGION) AS REGION,
    CASE WHEN a.REGION IS NOT NULL THEN a.CD_REF ELSE b.CD_REF END AS CD_REF,
    a.PR, a.PR_det, b.LRR, b.LRR_det
  FROM pr a FULL JOIN lrr b ON a.REGION = b.REGION AND a.CD_REF IS NOT DISTINCT FROM b.CD_REF
), j2 AS (
  SELECT coalesce(a.REGION, b.REGION) AS REGION,
    CASE WHEN a.REGION IS NOT NULL THEN a.CD_REF ELSE b.CD_REF END AS CD_REF,
    a.PR, a.PR_det, a.LRR, a.LRR_det, b.LRR_N, b.LRR_N_det, b.LRR_H, b.LRR_H_det, b.LRR_P, b.LRR_P_det
  FROM j1 a FULL JOIN season b ON a.REGION = b.REGION AND a.CD_REF IS NOT DISTINCT FROM b.CD_REF
), j3 AS (
  SELECT coalesce(a.REGION, b.REGION) AS REGION,
    CASE WHEN a.REGION IS NOT NULL THEN a.CD_REF ELSE b.CD_REF END AS CD_REF,
    a.* EXCLUDE (REGION, CD_REF), b.PD, b.PD_det
  FROM j2 a FULL JOIN pd b ON a.REGION = b.REGION AND a.CD_REF IS NOT DISTINCT FROM b.CD_REF
), j4 AS (
  SELECT coalesce(a.REGION, b.REGION) AS REGION,
    CASE WHEN a.REGION IS NOT NULL THEN a.CD_REF ELSE b.CD_REF END AS CD_REF,
    a.* EXCLUDE (REGION, CD_REF), b.ZNIEFF, b.ZNIEFF_det
  FROM j3 a FULL JOIN z b ON a.REGION = b.REGION AND a.CD_REF IS NOT DISTINCT FROM b.CD_REF
)
SELECT REGION, CD_REF, nullif(PR, '') AS PR, nullif(PR_det, '') AS PR_det, nullif(LRR, '') AS LRR,
  nullif(LRR_det, '') AS LRR_det, nullif(LRR_N, '') AS LRR_N, nullif(LRR_N_det, '') AS LRR_N_det,
  nullif(LRR_H, '') AS LRR_H, nullif(LRR_H_det, '') AS LRR_H_det, nullif(LRR_P, '') AS LRR_P,
  nullif(LRR_P_det, '') AS LRR_P_det, nullif(PD, '') AS PD, nullif(PD_det, '') AS PD_det,
  nullif(ZNIEFF, '') AS ZNIEFF, nullif(ZNIEFF_det, '') AS ZNIEFF_det
FROM j4
