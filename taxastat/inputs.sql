-- Inputs as the jobs see them: ord is the row position in the stored table,
-- text trimmed of spaces, tabs and line breaks at both ends (bird lists as given).
WITH RECURSIVE t_taxref AS (
  SELECT row_number() OVER () - 1 AS ord, CD_NOM, CD_REF,
    trim(RANG, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS RANG,
    trim(FR, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS FR,
    trim(REGNE, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS REGNE,
    trim(CLASSE, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS CLASSE,
    trim(ORDRE, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS ORDRE,
    trim(FAMILLE, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS FAMILLE,
    HABITAT,
    trim(GROUP1_INPN, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS GROUP1_INPN,
    trim(GROUP2_INPN, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS GROUP2_INPN,
    trim(GROUP3_INPN, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS GROUP3_INPN,
    trim(LB_NOM, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS LB_NOM,
    trim(NOM_COMPLET, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS NOM_COMPLET,
    trim(NOM_VERN, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS NOM_VERN
  FROM taxref
), t_bdc AS (
  SELECT row_number() OVER () - 1 AS ord, CD_NOM, CD_REF,
    trim(LB_NOM, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS LB_NOM,
    trim(LB_TYPE_STATUT, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS LB_TYPE_STATUT,
    trim(LB_ADM_TR, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS LB_ADM_TR,
    trim(NIVEAU_ADMIN, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS NIVEAU_ADMIN,
    trim(CODE_STATUT, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS CODE_STATUT,
    trim(LABEL_STATUT, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS LABEL_STATUT,
    trim(RQ_STATUT, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS RQ_STATUT,
    trim(FULL_CITATION, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS FULL_CITATION,
    trim(DOC_URL, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOC_URL,
    trim(REGNE, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS REGNE,
    trim(CLASSE, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS CLASSE
  FROM bdc
), t_dep AS (
  SELECT row_number() OVER () - 1 AS ord,
    trim(dep, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS dep,
    trim(anc_reg, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS anc_reg,
    trim(reg, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS reg
  FROM dep
), t_lrnn AS (
  SELECT row_number() OVER () - 1 AS ord, CD_REF,
    trim(RANG, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS RANG,
    trim(STATUT, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS STATUT,
    trim(CRITERES, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS CRITERES
  FROM lrnn
), t_lrnh AS (
  SELECT row_number() OVER () - 1 AS ord, CD_REF,
    trim(RANG, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS RANG,
    trim(STATUT, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS STATUT,
    trim(CRITERES, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS CRITERES
  FROM lrnh
), t_lrnp AS (
  SELECT row_number() OVER () - 1 AS ord, CD_REF,
    trim(RANG, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS RANG,
    trim(STATUT, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS STATUT,
    trim(CRITERES, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS CRITERES
  FROM lrnp
), t_zh AS (
  SELECT row_number() OVER () - 1 AS ord, CD_REF FROM zh
), t_paca AS (
  SELECT row_number() OVER () - 1 AS ord, * FROM lrr_paca
), t_aura AS (
  SELECT row_number() OVER () - 1 AS ord, * FROM lrr_aura
), hierarchy AS (
  SELECT anc_reg AS REGION, arg_min(reg, ord) AS parent, list_sort(list(DISTINCT dep)) AS departments
  FROM t_dep WHERE anc_reg IS NOT NULL AND anc_reg <> '' GROUP BY anc_reg
), bridge AS (
  SELECT DISTINCT REGION, territory,
    territory <> REGION AND territory <> parent AS is_department,
    CASE WHEN REGION = 'Provence-Alpes-Côte-d''Azur' THEN 'lrr_paca'
         WHEN parent = 'Auvergne-Rhône-Alpes' THEN 'lrr_aura' ELSE 'bdc' END AS source
  FROM (SELECT REGION, parent, unnest(list_concat([REGION, parent], departments)) AS territory FROM hierarchy)
), routing AS (
  SELECT REGION,
    CASE WHEN REGION = 'Provence-Alpes-Côte-d''Azur' THEN 'lrr_paca'
         WHEN parent = 'Auvergne-Rhône-Alpes' THEN 'lrr_aura' ELSE 'bdc' END AS source
  FROM hierarchy
)
