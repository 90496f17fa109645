, r AS (
  SELECT b.REGION, x.* FROM t_bdc x JOIN bridge b ON x.LB_ADM_TR = b.territory
  WHERE x.LB_TYPE_STATUT = 'ZNIEFF Déterminantes'
), firsts AS (
  SELECT REGION, CD_REF, RQ_STATUT, min(ord) AS first_ord FROM r WHERE RQ_STATUT <> ''
  GROUP BY REGION, CD_REF, RQ_STATUT
), det AS (
  SELECT REGION, CD_REF, string_agg(RQ_STATUT, ' ; ' ORDER BY first_ord) AS d FROM firsts GROUP BY REGION, CD_REF
)
SELECT k.REGION, k.CD_REF, 'Oui' AS ZNIEFF, coalesce(det.d, '') AS ZNIEFF_det
FROM (SELECT DISTINCT REGION, CD_REF FROM r) k
LEFT JOIN det ON k.REGION = det.REGION AND k.CD_REF = det.CD_REF
