, r AS (
  SELECT d.anc_reg AS REGION, x.* FROM t_bdc x JOIN t_dep d ON x.LB_ADM_TR = d.dep
  WHERE x.LB_TYPE_STATUT = 'Protection départementale' AND d.anc_reg IS NOT NULL AND d.anc_reg <> ''
), per_dep AS (
  SELECT REGION, LB_ADM_TR, CD_REF, count(*) AS n,
    LB_ADM_TR || ' : ' || string_agg(coalesce(CODE_STATUT, 'NA'), ' , ' ORDER BY ord) AS entry,
    coalesce(string_agg(RQ_STATUT, ', ' ORDER BY ord) FILTER (WHERE RQ_STATUT <> ''), '') AS det
  FROM r GROUP BY REGION, LB_ADM_TR, CD_REF
), repeated AS (
  SELECT REGION, LB_ADM_TR, CD_REF, entry, det, unnest(range(n)) AS k FROM per_dep
)
SELECT REGION, CD_REF,
  string_agg(entry, ', ' ORDER BY LB_ADM_TR, k) AS PD,
  coalesce(string_agg(det, ', ' ORDER BY LB_ADM_TR, k) FILTER (WHERE det <> ''), '') AS PD_det
FROM repeated GROUP BY REGION, CD_REF
