, words AS (
  SELECT DISTINCT lower(w) AS word, CD_REF
  FROM (SELECT unnest(regexp_extract_all(NOM_VERN, '\pL+')) AS w, CD_REF FROM t_taxref WHERE NOM_VERN IS NOT NULL)
  WHERE length(w) >= 3
)
SELECT word, count(*) AS n_taxa, list_sort(list(CD_REF)) AS taxa FROM words GROUP BY word
