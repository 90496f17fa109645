SELECT b.CD_REF, t.CD_REF AS accepted_ref, count(*) AS n_rows
FROM t_bdc b JOIN t_taxref t ON b.CD_REF = t.CD_NOM AND t.CD_REF <> t.CD_NOM
GROUP BY b.CD_REF, t.CD_REF
