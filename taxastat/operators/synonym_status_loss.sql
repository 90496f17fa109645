, misfiled AS (
  SELECT t.CD_REF, b.LB_TYPE_STATUT, b.CD_REF AS filed
  FROM t_bdc b JOIN t_taxref t ON b.CD_NOM = t.CD_NOM
  WHERE t.CD_REF <> b.CD_REF
)
SELECT m.CD_REF, m.LB_TYPE_STATUT, count(*) AS n_rows, list_sort(list(DISTINCT m.filed)) AS register_refs
FROM misfiled m
WHERE NOT EXISTS (SELECT 1 FROM t_bdc o WHERE o.CD_REF = m.CD_REF AND o.LB_TYPE_STATUT = m.LB_TYPE_STATUT)
GROUP BY m.CD_REF, m.LB_TYPE_STATUT
