WITH kept AS (
  SELECT *, (CASE WHEN regexp_full_match((dataNotificacao), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?') THEN TRY_CAST(substr((dataNotificacao), 1, 10) AS DATE) END) AS data FROM test_notifications
), kept2 AS (
  SELECT * FROM kept
  WHERE data BETWEEN DATE '2020-03-01' AND DATE '2022-01-16'
    AND (evolucaoCaso IS NULL OR evolucaoCaso <> 'Cancelado')
), once AS (
  SELECT DISTINCT ON (notificacao_id) * FROM kept2
), notified AS (
  SELECT CAST(data - CAST(dayofweek(data) AS INTEGER) AS DATE) AS week_start, microrregiao['mesorregiao']['UF']['sigla'] AS uf, COUNT(*) AS n
  FROM once JOIN municipality_registry ON CAST(id AS VARCHAR) = municipioIBGE
  WHERE resultadoTeste = 'Positivo' OR starts_with(classificacaoFinal, 'Confirma') GROUP BY ALL
), s AS (
  SELECT CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start, state AS uf, SUM("newCases") AS n
  FROM (SELECT DISTINCT ON (date, state) * FROM state_daily_cases) WHERE state <> 'TOTAL' GROUP BY ALL
), m AS (
  SELECT CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start, state AS uf, SUM("newCases") AS n
  FROM (SELECT DISTINCT ON (date, "ibgeID") * FROM city_daily_cases) WHERE state <> 'TOTAL' GROUP BY ALL
), p AS (
  SELECT CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start, state AS uf, SUM(new_confirmed) AS n
  FROM (SELECT DISTINCT ON (date, city_ibge_code) * FROM place_daily_cases) WHERE state <> 'TOTAL' AND place_type = 'state' GROUP BY ALL
), k AS (
  SELECT week_start, uf FROM s UNION SELECT week_start, uf FROM m UNION SELECT week_start, uf FROM p
  UNION SELECT week_start, uf FROM notified WHERE uf IS NOT NULL
), j AS (
  SELECT k.*, CAST(COALESCE(s.n, 0) AS BIGINT) AS casos_estado, CAST(COALESCE(m.n, 0) AS BIGINT) AS casos_municipios,
    CAST(COALESCE(p.n, 0) AS BIGINT) AS casos_lugares, CAST(COALESCE(notified.n, 0) AS BIGINT) AS casos_notificados
  FROM k LEFT JOIN s USING (week_start, uf) LEFT JOIN m USING (week_start, uf) LEFT JOIN p USING (week_start, uf)
  LEFT JOIN notified USING (week_start, uf)
)
SELECT week_start, CAST(year(week_start + 3) AS INTEGER) AS ano_epi, CAST((dayofyear(week_start + 3) - 1) // 7 + 1 AS INTEGER) AS semana_epi, uf,
  casos_estado, casos_municipios, casos_lugares, casos_notificados, casos_municipios - casos_estado AS diferenca_municipios,
  CASE WHEN casos_estado <> 0 THEN CAST(casos_notificados AS DOUBLE) / casos_estado END AS proporcao_notificada
FROM j
