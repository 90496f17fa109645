SELECT CD_REF,
  string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS PN,
  coalesce(string_agg(RQ_STATUT, ', ' ORDER BY ord) FILTER (WHERE RQ_STATUT <> ''), '') AS PN_det
FROM t_bdc
WHERE LB_TYPE_STATUT = 'Protection nationale' AND LB_ADM_TR IN ('France', 'France métropolitaine')
GROUP BY CD_REF
