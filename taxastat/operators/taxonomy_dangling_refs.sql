SELECT CD_NOM, CD_REF FROM t_taxref a WHERE NOT EXISTS (SELECT 1 FROM t_taxref b WHERE b.CD_NOM = a.CD_REF)
