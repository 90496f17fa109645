, both_releases AS (
  SELECT CD_REF, LB_TYPE_STATUT, LB_ADM_TR, CODE_STATUT, 'added' AS change FROM t_bdc
  UNION ALL
  SELECT CD_REF, trim(LB_TYPE_STATUT, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS LB_TYPE_STATUT,
    trim(LB_ADM_TR, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS LB_ADM_TR,
    trim(CODE_STATUT, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS CODE_STATUT, 'withdrawn'
  FROM bdc_previous
), statuses AS (
  SELECT DISTINCT coalesce(t.CD_REF, b.CD_REF) AS CD_REF, LB_TYPE_STATUT, LB_ADM_TR, CODE_STATUT, change
  FROM both_releases b LEFT JOIN t_taxref t ON t.CD_NOM = b.CD_REF
)
SELECT CD_REF, LB_TYPE_STATUT, LB_ADM_TR, CODE_STATUT, min(change) AS change
FROM statuses GROUP BY CD_REF, LB_TYPE_STATUT, LB_ADM_TR, CODE_STATUT HAVING count(*) = 1
