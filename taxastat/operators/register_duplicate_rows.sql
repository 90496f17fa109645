SELECT CD_NOM, CD_REF, LB_NOM, LB_TYPE_STATUT, LB_ADM_TR, NIVEAU_ADMIN, CODE_STATUT, LABEL_STATUT, RQ_STATUT,
  FULL_CITATION, DOC_URL, REGNE, CLASSE, count(*) AS copies
FROM bdc GROUP BY ALL HAVING count(*) >= 2
