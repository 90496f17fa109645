, ids AS (
  SELECT DISTINCT id FROM (SELECT CD_REF AS id FROM t_lrnn UNION ALL SELECT CD_REF FROM t_lrnh
    UNION ALL SELECT CD_REF FROM t_lrnp UNION ALL SELECT CD_REF FROM t_zh UNION ALL SELECT CD_NOM FROM t_aura)
  WHERE id IS NOT NULL
)
SELECT i.id, t.CD_NOM IS NOT NULL AS known, coalesce(t.CD_REF, i.id) AS lenient_ref, t.CD_REF AS strict_ref
FROM ids i LEFT JOIN t_taxref t ON t.CD_NOM = i.id
