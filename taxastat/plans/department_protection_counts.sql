, deps AS (SELECT DISTINCT dep FROM t_dep WHERE dep IS NOT NULL AND dep <> '')
SELECT d.dep, (SELECT count(DISTINCT CD_REF) FROM t_bdc b
               WHERE b.LB_TYPE_STATUT = 'Protection départementale' AND b.LB_ADM_TR = d.dep) AS n_taxa
FROM deps d
