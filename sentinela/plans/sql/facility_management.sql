SELECT f.CO_CNES, f.CO_NATUREZA_JUR, n.DS_NATUREZA_JUR,
  CASE WHEN n.DS_NATUREZA_JUR IN ('AUTARQUIA FEDERAL', 'AUTARQUIA MUNICIPAL', 'EMPRESA PUBLICA', 'MUNICIPIO', 'ORGAO PUBLICO DO PODER EXECUTIVO ESTADUAL OU DO DISTRITO FEDERAL') THEN 'Público' ELSE 'Privado' END AS GESTAO
FROM health_facilities f LEFT JOIN legal_natures n ON n.CO_NATUREZA_JUR = f.CO_NATUREZA_JUR
