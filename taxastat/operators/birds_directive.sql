, scoped AS (
  SELECT * FROM t_bdc
  WHERE LB_TYPE_STATUT = 'Directive Oiseaux' AND LB_ADM_TR IN ('France', 'France métropolitaine')
), codes AS (
  SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY first_ord) AS DO
  FROM (SELECT CD_REF, CODE_STATUT, min(ord) AS first_ord FROM scoped GROUP BY CD_REF, CODE_STATUT)
  GROUP BY CD_REF
), remarks AS (
  SELECT CD_REF, coalesce(string_agg(RQ_STATUT, ', ' ORDER BY ord) FILTER (WHERE RQ_STATUT <> ''), '') AS DO_det
  FROM scoped GROUP BY CD_REF
)
SELECT c.CD_REF, c.DO, r.DO_det FROM codes c JOIN remarks r ON c.CD_REF = r.CD_REF
