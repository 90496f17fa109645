SELECT CASE WHEN t.CD_NOM IS NOT NULL THEN t.CD_REF ELSE p.CD_REF END AS CD_REF,
  string_agg(coalesce(p.STATUT, 'NA'), ', ' ORDER BY p.ord) AS LRN_N,
  string_agg(coalesce(p.CRITERES, 'NA'), ', ' ORDER BY p.ord) AS LRN_N_det
FROM t_lrnn p LEFT JOIN t_taxref t ON p.CD_REF = t.CD_NOM
WHERE p.RANG <> 'POP'
GROUP BY 1
