, r AS (
  SELECT b.REGION, x.* FROM t_bdc x JOIN bridge b ON x.LB_ADM_TR = b.territory AND NOT b.is_department
  WHERE x.LB_TYPE_STATUT = 'Liste rouge régionale' AND x.CLASSE <> 'Aves'
)
SELECT REGION, CD_REF,
  string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS LRR,
  coalesce(string_agg(RQ_STATUT, ', ' ORDER BY ord) FILTER (WHERE RQ_STATUT <> ''), '') AS LRR_det
FROM r GROUP BY REGION, CD_REF
