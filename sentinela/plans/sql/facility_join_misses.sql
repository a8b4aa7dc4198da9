WITH s AS (
  SELECT caso_id, (CASE WHEN regexp_full_match((DT_NOTIFIC), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime((DT_NOTIFIC), '%d/%m/%Y') AS DATE) END) AS DT_NOTIFIC, (CASE WHEN regexp_full_match((DT_SIN_PRI), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime((DT_SIN_PRI), '%d/%m/%Y') AS DATE) END) AS DT_SIN_PRI, (CASE WHEN regexp_full_match((DT_INTERNA), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime((DT_INTERNA), '%d/%m/%Y') AS DATE) END) AS DT_INTERNA,
    (CASE WHEN regexp_full_match((DT_ENTUTI), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime((DT_ENTUTI), '%d/%m/%Y') AS DATE) END) AS DT_ENTUTI, SG_UF_NOT, CO_UNI_NOT, CLASSI_FIN, HOSPITAL, UTI FROM severe_cases
), enr0 AS (
  SELECT s.*, f.CO_CNES, f.NO_FANTASIA, f.CO_NATUREZA_JUR, n.DS_NATUREZA_JUR,
    CASE WHEN n.DS_NATUREZA_JUR IN ('AUTARQUIA FEDERAL', 'AUTARQUIA MUNICIPAL', 'EMPRESA PUBLICA', 'MUNICIPIO', 'ORGAO PUBLICO DO PODER EXECUTIVO ESTADUAL OU DO DISTRITO FEDERAL') THEN 'Público' ELSE 'Privado' END AS GESTAO
  FROM s LEFT JOIN health_facilities f ON f.CO_CNES = s.CO_UNI_NOT
  LEFT JOIN legal_natures n ON n.CO_NATUREZA_JUR = f.CO_NATUREZA_JUR
  WHERE s.DT_NOTIFIC >= DATE '2020-03-01'
), enr AS (
  SELECT *, CAST((DT_NOTIFIC) - CAST(dayofweek((DT_NOTIFIC)) AS INTEGER) AS DATE) AS week_start,
    CASE WHEN CLASSI_FIN IS NULL THEN 'Não especificado' WHEN CLASSI_FIN = 5 THEN 'COVID-19' ELSE 'Outros' END AS classe
  FROM enr0
)
SELECT SG_UF_NOT, CAST(COUNT(*) AS BIGINT) AS casos, CAST(COUNT(*) FILTER (WHERE CO_UNI_NOT IS NULL) AS BIGINT) AS sem_codigo,
  CAST(COUNT(*) FILTER (WHERE CO_UNI_NOT IS NOT NULL AND CO_CNES IS NULL) AS BIGINT) AS sem_estabelecimento
FROM enr GROUP BY 1
