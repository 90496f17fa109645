, taxa AS (
  SELECT CD_REF, REGNE, RANG, FAMILLE, trim(regexp_replace(LB_NOM, '\s+', ' ', 'g')) AS name
  FROM t_taxref
  WHERE CD_NOM = CD_REF AND RANG IN ('FM', 'GN', 'ES', 'SSES', 'VAR', 'SVAR', 'FO')
    AND FR IN ('B', 'C', 'D', 'E', 'I', 'J', 'M', 'P', 'Q', 'S')
), codes AS (
  SELECT DISTINCT CD_REF, CODE_STATUT AS code FROM t_bdc
  WHERE LB_TYPE_STATUT = 'Protection nationale' AND LB_ADM_TR IN ('France', 'France métropolitaine') AND CODE_STATUT <> ''
), pairs AS (
  SELECT a.CD_REF AS upper_id, b.CD_REF AS lower_id
  FROM taxa a JOIN taxa b ON a.REGNE = b.REGNE AND a.CD_REF <> b.CD_REF AND a.name <> ''
    AND (starts_with(b.name, a.name || ' ') OR (a.RANG = 'FM' AND a.name = b.FAMILLE))
), found AS (
  SELECT CD_REF, 'own' AS source, code FROM codes
  UNION SELECT lower_id, 'above', code FROM pairs JOIN codes ON upper_id = codes.CD_REF
  UNION SELECT upper_id, 'below', code FROM pairs JOIN codes ON lower_id = codes.CD_REF
)
SELECT t.CD_REF,
  coalesce(list_sort(list(DISTINCT code) FILTER (WHERE source = 'own')), []) AS own,
  coalesce(list_sort(list(DISTINCT code) FILTER (WHERE source = 'above')), []) AS from_above,
  coalesce(list_sort(list(DISTINCT code) FILTER (WHERE source = 'below')), []) AS from_below
FROM taxa t LEFT JOIN found f ON t.CD_REF = f.CD_REF
GROUP BY t.CD_REF
