SELECT CD_REF, count(*) AS n_rows, count(DISTINCT LB_TYPE_STATUT) AS n_types FROM t_bdc
WHERE CD_REF NOT IN (SELECT CD_NOM FROM t_taxref) GROUP BY CD_REF
