, walk(start, cur, hops, path) AS (
  SELECT CD_NOM, CD_NOM, 0, [CD_NOM] FROM t_taxref
  UNION ALL
  SELECT w.start, y.CD_NOM, w.hops + 1, list_append(w.path, y.CD_NOM)
  FROM walk w JOIN t_taxref x ON x.CD_NOM = w.cur AND x.CD_REF <> x.CD_NOM
  JOIN t_taxref y ON y.CD_NOM = x.CD_REF
  WHERE NOT list_contains(w.path, y.CD_NOM)
), last AS (
  SELECT start, arg_max(cur, hops) AS cur, max(hops) AS hops FROM walk GROUP BY start
)
SELECT l.start AS CD_NOM,
  CASE WHEN c.CD_REF = c.CD_NOM THEN c.CD_NOM END AS final_ref,
  CAST(CASE WHEN c.CD_REF = c.CD_NOM OR n.CD_NOM IS NULL THEN l.hops END AS INTEGER) AS hops,
  CASE WHEN c.CD_REF = c.CD_NOM THEN 'accepted' WHEN n.CD_NOM IS NULL THEN 'dangling' ELSE 'cycle' END AS status
FROM last l JOIN t_taxref c ON c.CD_NOM = l.cur LEFT JOIN t_taxref n ON n.CD_NOM = c.CD_REF
