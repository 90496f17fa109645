, patch AS (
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
), patched AS (
  SELECT ro.REGION, t.CD_REF, p.LRR_N, p.LRR_N_det, p.LRR_H, p.LRR_H_det, p.LRR_P, p.LRR_P_det
  FROM patch p JOIN routing ro ON p.source = ro.source LEFT JOIN t_taxref t ON p.id = t.CD_NOM
), fallback AS (
  SELECT b.REGION, x.CD_REF,
    string_agg(coalesce(x.CODE_STATUT, 'NA'), ', ' ORDER BY x.ord) AS LRR_N,
    coalesce(string_agg(x.RQ_STATUT, ', ' ORDER BY x.ord) FILTER (WHERE x.RQ_STATUT <> ''), '') AS LRR_N_det
  FROM t_bdc x JOIN bridge b ON x.LB_ADM_TR = b.territory AND NOT b.is_department AND b.source = 'bdc'
  WHERE x.LB_TYPE_STATUT = 'Liste rouge régionale' 
  GROUP BY b.REGION, x.CD_REF
)
SELECT * FROM patched
UNION ALL
SELECT REGION, CD_REF, LRR_N, LRR_N_det, '' AS LRR_H, '' AS LRR_H_det, '' AS LRR_P, '' AS LRR_P_det FROM fallback
