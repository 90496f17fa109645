, names AS (
  SELECT n FROM (SELECT dep AS n FROM t_dep UNION SELECT anc_reg FROM t_dep UNION SELECT reg FROM t_dep)
  WHERE n IS NOT NULL AND n <> ''
), deps AS (SELECT DISTINCT dep AS n FROM t_dep WHERE dep IS NOT NULL AND dep <> '')
SELECT LB_TYPE_STATUT, LB_ADM_TR, count(*) AS n_rows FROM t_bdc
WHERE (LB_TYPE_STATUT IN ('Protection régionale', 'Liste rouge régionale', 'ZNIEFF Déterminantes')
       AND LB_ADM_TR NOT IN (SELECT n FROM names))
   OR (LB_TYPE_STATUT = 'Protection départementale' AND LB_ADM_TR NOT IN (SELECT n FROM deps))
GROUP BY LB_TYPE_STATUT, LB_ADM_TR
