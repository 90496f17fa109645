SELECT CD_REF, RANG, FR, REGNE, LB_NOM FROM t_taxref
WHERE CD_NOM = CD_REF AND RANG IN ('FM', 'GN', 'ES', 'SSES', 'VAR', 'SVAR', 'FO')
  AND FR IN ('B', 'C', 'D', 'E', 'I', 'J', 'M', 'P', 'Q', 'S')
