, old_names AS (
  SELECT DISTINCT p.CD_REF, t.CD_REF AS successor FROM taxref_previous p LEFT JOIN t_taxref t ON p.CD_NOM = t.CD_NOM
), old_taxa AS (
  SELECT CD_REF, coalesce(list_sort(list(successor) FILTER (WHERE successor IS NOT NULL)), []) AS successors
  FROM old_names WHERE CD_REF IS NOT NULL GROUP BY CD_REF
)
SELECT CD_REF, successors,
  CASE WHEN len(successors) = 0 THEN 'withdrawn'
       WHEN len(successors) > 1 THEN 'split'
       WHEN EXISTS (SELECT 1 FROM old_names o WHERE o.successor = successors[1] AND o.CD_REF <> old_taxa.CD_REF) THEN 'merged'
       WHEN successors[1] <> CD_REF THEN 'renamed'
       ELSE 'kept' END AS outcome
FROM old_taxa
