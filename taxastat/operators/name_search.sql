SELECT CD_NOM, CD_REF, LB_NOM, NOM_VERN FROM taxref
WHERE contains(trim(regexp_replace(lower(strip_accents(LB_NOM)), '\s+', ' ', 'g')), 'grenouille')
   OR contains(trim(regexp_replace(lower(strip_accents(NOM_VERN)), '\s+', ' ', 'g')), 'grenouille')
