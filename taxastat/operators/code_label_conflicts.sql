, labels AS (SELECT DISTINCT LB_TYPE_STATUT, CODE_STATUT, LABEL_STATUT FROM t_bdc WHERE LABEL_STATUT IS NOT NULL)
SELECT LB_TYPE_STATUT, CODE_STATUT, count(*) AS n_labels, list_sort(list(LABEL_STATUT)) AS labels
FROM labels GROUP BY LB_TYPE_STATUT, CODE_STATUT HAVING count(*) >= 2
