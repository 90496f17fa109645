SELECT a.CD_REF, (SELECT count(*) FROM t_taxref s WHERE s.CD_REF = a.CD_REF AND s.CD_NOM <> s.CD_REF) AS n_synonyms
FROM t_taxref a WHERE a.CD_NOM = a.CD_REF
