SELECT CD_REF,
  string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS LRN,
  coalesce(string_agg(RQ_STATUT, ', ' ORDER BY ord) FILTER (WHERE RQ_STATUT <> ''), '') AS LRN_det
FROM t_bdc
WHERE LB_TYPE_STATUT = 'Liste rouge nationale' AND LB_ADM_TR IN ('France', 'France métropolitaine')
  AND CLASSE <> 'Aves'
GROUP BY CD_REF
