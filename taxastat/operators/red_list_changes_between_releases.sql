, both_releases AS (
  SELECT CD_REF, LB_TYPE_STATUT, LB_ADM_TR, CODE_STATUT, CLASSE, true AS is_current FROM t_bdc
  UNION ALL
  SELECT CD_REF, trim(LB_TYPE_STATUT, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
    trim(LB_ADM_TR, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
    trim(CODE_STATUT, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
    trim(CLASSE, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), false
  FROM bdc_previous
), categories AS (
  SELECT DISTINCT coalesce(t.CD_REF, b.CD_REF) AS CD_REF, CODE_STATUT, is_current
  FROM both_releases b LEFT JOIN t_taxref t ON t.CD_NOM = b.CD_REF
  WHERE LB_TYPE_STATUT = 'Liste rouge nationale' AND LB_ADM_TR IN ('France', 'France métropolitaine')
    AND b.CLASSE <> 'Aves' AND CODE_STATUT <> ''
), listed AS (
  SELECT CD_REF,
    string_agg(CODE_STATUT, ', ' ORDER BY CODE_STATUT) FILTER (WHERE NOT is_current) AS LRN_previous,
    string_agg(CODE_STATUT, ', ' ORDER BY CODE_STATUT) FILTER (WHERE is_current) AS LRN_current
  FROM categories GROUP BY CD_REF
)
SELECT * FROM listed WHERE LRN_previous IS DISTINCT FROM LRN_current
