WITH s AS (
  SELECT caso_id, (CASE WHEN regexp_full_match((DT_NOTIFIC), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime((DT_NOTIFIC), '%d/%m/%Y') AS DATE) END) AS DT_NOTIFIC, (CASE WHEN regexp_full_match((DT_SIN_PRI), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime((DT_SIN_PRI), '%d/%m/%Y') AS DATE) END) AS DT_SIN_PRI, (CASE WHEN regexp_full_match((DT_INTERNA), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime((DT_INTERNA), '%d/%m/%Y') AS DATE) END) AS DT_INTERNA,
    (CASE WHEN regexp_full_match((DT_ENTUTI), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime((DT_ENTUTI), '%d/%m/%Y') AS DATE) END) AS DT_ENTUTI, SG_UF_NOT, CO_UNI_NOT, CLASSI_FIN, HOSPITAL, UTI FROM severe_cases
), enr0 AS (
  SELECT s.*, f.CO_CNES, f.NO_FANTASIA, f.CO_NATUREZA_JUR, n.DS_NATUREZA_JUR,
    CASE WHEN n.DS_NATUREZA_JUR IN ('AUTARQUIA FEDERAL', 'AUTARQUIA MUNICIPAL', 'EMPRESA PUBLICA', 'MUNICIPIO', 'ORGAO PUBLICO DO PODER EXECUTIVO ESTADUAL OU DO DISTRITO FEDERAL') THEN 'Público' ELSE 'Privado' END AS GESTAO
  FROM s LEFT JOIN health_facilities f ON f.CO_CNES = s.CO_UNI_NOT
  LEFT JOIN legal_natures n ON n.CO_NATUREZA_JUR = f.CO_NATUREZA_JUR
  WHERE s.DT_NOTIFIC >= DATE '2020-03-01'
), w AS (
  SELECT SG_UF_NOT, GESTAO, 'internação' AS etapa, DT_INTERNA - DT_SIN_PRI AS dias FROM enr0 WHERE HOSPITAL = 1
  UNION ALL SELECT SG_UF_NOT, GESTAO, 'UTI', DT_ENTUTI - DT_INTERNA FROM enr0 WHERE HOSPITAL = 1
)
SELECT SG_UF_NOT, GESTAO, etapa, COUNT(*) FILTER (dias >= 0) AS casos, COUNT(*) FILTER (dias < 0) AS inconsistentes,
  CAST(quantile_disc(dias, 0.5) FILTER (dias >= 0) AS INTEGER) AS dias_mediana,
  CAST(quantile_disc(dias, 0.9) FILTER (dias >= 0) AS INTEGER) AS dias_p90
FROM w WHERE dias IS NOT NULL GROUP BY ALL
