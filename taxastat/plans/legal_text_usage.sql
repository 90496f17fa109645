, scope AS (
  SELECT n FROM (SELECT dep AS n FROM t_dep UNION SELECT anc_reg FROM t_dep UNION SELECT reg FROM t_dep
                 UNION SELECT 'France' UNION SELECT 'France métropolitaine')
  WHERE n IS NOT NULL AND n <> ''
)
SELECT LB_TYPE_STATUT, CODE_STATUT, LABEL_STATUT, count(DISTINCT CD_REF) AS n_taxa FROM t_bdc
WHERE LB_TYPE_STATUT IN ('Protection nationale', 'Protection régionale', 'Protection départementale',
                         'Directive Oiseaux', 'Directive Habitat')
  AND LB_ADM_TR IN (SELECT n FROM scope)
GROUP BY LB_TYPE_STATUT, CODE_STATUT, LABEL_STATUT
