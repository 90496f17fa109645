SELECT DISTINCT CASE WHEN t.CD_NOM IS NOT NULL THEN t.CD_REF ELSE z.CD_REF END AS CD_REF, 'Oui' AS ZH
FROM t_zh z LEFT JOIN t_taxref t ON z.CD_REF = t.CD_NOM
