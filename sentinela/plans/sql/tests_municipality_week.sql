WITH kept AS (
  SELECT *, (CASE WHEN regexp_full_match((dataNotificacao), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?') THEN TRY_CAST(substr((dataNotificacao), 1, 10) AS DATE) END) AS data FROM test_notifications
), kept2 AS (
  SELECT * FROM kept
  WHERE data BETWEEN DATE '2020-03-01' AND DATE '2022-01-16'
    AND (evolucaoCaso IS NULL OR evolucaoCaso <> 'Cancelado')
), g AS (
  SELECT CAST((data) - CAST(dayofweek((data)) AS INTEGER) AS DATE) AS week_start, CAST(municipioIBGE AS VARCHAR) AS municipio_ibge, (CASE WHEN (tipoTeste) = 'RT-PCR' THEN 'RT-PCR' WHEN (tipoTeste) IS NOT NULL THEN 'Teste rápido' END) AS tipo_teste,
    MAX(data) AS ult, CAST(COUNT(*) AS BIGINT) AS testes_total,
    CAST(COUNT(*) FILTER (WHERE resultadoTeste = 'Negativo') AS BIGINT) AS testes_negativos,
    CAST(COUNT(*) FILTER (WHERE resultadoTeste = 'Positivo') AS BIGINT) AS testes_positivos,
    CAST(COUNT(*) FILTER (WHERE resultadoTeste = 'Inconclusivo ou Indeterminado') AS BIGINT) AS testes_inconclusivos, CAST(COUNT(*) FILTER (WHERE resultadoTeste = 'Positivo' OR starts_with(classificacaoFinal, 'Confirma')) AS BIGINT) AS casos_confirmados
  FROM kept2 WHERE regexp_matches(arquivo, '^dados-.*\.csv$') GROUP BY 1, 2, 3
), wl AS (
  SELECT week_start, MAX(ult) AS ultimo_dia_semana FROM g GROUP BY 1
), dim AS (
  SELECT CAST(id AS VARCHAR) AS municipio_ibge, nome AS municipio, microrregiao['mesorregiao']['UF']['sigla'] AS uf
  FROM municipality_registry
), muni AS (
  SELECT g.week_start, CAST(year((g.week_start) + 3) AS INTEGER) AS ano_epi, CAST((dayofyear((g.week_start) + 3) - 1) // 7 + 1 AS INTEGER) AS semana_epi, dim.municipio_ibge, g.tipo_teste,
    dim.municipio, dim.uf, wl.ultimo_dia_semana, g.testes_total, g.testes_negativos, g.testes_positivos,
    g.testes_inconclusivos, g.casos_confirmados
  FROM dim LEFT JOIN g ON g.municipio_ibge = dim.municipio_ibge LEFT JOIN wl ON wl.week_start = g.week_start
)
SELECT * FROM muni
