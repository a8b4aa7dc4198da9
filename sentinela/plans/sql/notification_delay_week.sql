WITH kept AS (
  SELECT *, (CASE WHEN regexp_full_match((dataNotificacao), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?') THEN TRY_CAST(substr((dataNotificacao), 1, 10) AS DATE) END) AS data FROM test_notifications
), kept2 AS (
  SELECT * FROM kept
  WHERE data BETWEEN DATE '2020-03-01' AND DATE '2022-01-16'
    AND (evolucaoCaso IS NULL OR evolucaoCaso <> 'Cancelado')
), d AS (
  SELECT *, CAST(date_diff('day', data, CAST(timezone('UTC', recebido_em) AS DATE)) AS INTEGER) AS atraso FROM kept2
)
SELECT CAST((data) - CAST(dayofweek((data)) AS INTEGER) AS DATE) AS week_start, CAST(year((CAST((data) - CAST(dayofweek((data)) AS INTEGER) AS DATE)) + 3) AS INTEGER) AS ano_epi, CAST((dayofyear((CAST((data) - CAST(dayofweek((data)) AS INTEGER) AS DATE)) + 3) - 1) // 7 + 1 AS INTEGER) AS semana_epi, estado,
  CAST(COUNT(*) AS BIGINT) AS notificacoes, CAST(COUNT(*) FILTER (WHERE atraso > 14) AS BIGINT) AS tardias,
  CAST(MAX(atraso) AS INTEGER) AS atraso_max
FROM d GROUP BY 1, 2, 3, 4
