SELECT a.CD_NOM, a.CD_REF, b.CD_REF AS next_ref FROM t_taxref a JOIN t_taxref b ON a.CD_REF = b.CD_NOM
WHERE b.CD_REF <> b.CD_NOM
