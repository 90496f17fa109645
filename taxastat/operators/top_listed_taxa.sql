, counts AS (SELECT CD_REF, count(*) AS n_rows FROM t_bdc GROUP BY CD_REF),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, CD_REF) AS INTEGER) AS rank, CD_REF, n_rows FROM counts)
SELECT r.rank, r.CD_REF, r.n_rows, t.LB_NOM FROM ranked r LEFT JOIN t_taxref t ON t.CD_NOM = r.CD_REF
WHERE r.rank <= 100
