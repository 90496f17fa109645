, r AS (
  SELECT b.REGION, x.* FROM t_bdc x JOIN bridge b ON x.LB_ADM_TR = b.territory AND NOT b.is_department
  WHERE x.LB_TYPE_STATUT = 'Protection régionale'
)
SELECT REGION, CD_REF,
  string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS PR,
  coalesce(string_agg(RQ_STATUT, ', ' ORDER BY ord) FILTER (WHERE RQ_STATUT <> ''), '') AS PR_det
FROM r GROUP BY REGION, CD_REF
