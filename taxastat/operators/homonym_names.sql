, names AS (SELECT DISTINCT regexp_replace(LB_NOM, '\s+', ' ', 'g') AS LB_NOM, CD_REF FROM t_taxref WHERE LB_NOM IS NOT NULL)
SELECT LB_NOM, count(*) AS n_refs, list_sort(list(CD_REF)) AS refs FROM names GROUP BY LB_NOM HAVING count(*) >= 2
