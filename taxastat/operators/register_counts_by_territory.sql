SELECT LB_TYPE_STATUT, LB_ADM_TR, count(*) AS n_rows, count(DISTINCT CD_REF) AS n_taxa
FROM t_bdc GROUP BY LB_TYPE_STATUT, LB_ADM_TR
