SELECT table_name, id, count(*) AS n_rows FROM (
  SELECT 'lrnn' AS table_name, CD_REF AS id FROM lrnn UNION ALL SELECT 'lrnh', CD_REF FROM lrnh
  UNION ALL SELECT 'lrnp', CD_REF FROM lrnp UNION ALL SELECT 'zh', CD_REF FROM zh
  UNION ALL SELECT 'lrr_aura', CD_NOM FROM lrr_aura)
WHERE id IS NOT NULL GROUP BY table_name, id HAVING count(*) >= 2
