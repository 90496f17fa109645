SELECT dep, 'repeated' AS problem, count(*) AS n_rows FROM t_dep GROUP BY dep HAVING count(*) > 1
UNION ALL
SELECT dep, 'no former region', count(*) FROM t_dep WHERE anc_reg IS NULL OR anc_reg = '' GROUP BY dep
