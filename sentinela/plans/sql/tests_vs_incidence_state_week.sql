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
), st AS (
  SELECT week_start, tipo_teste, uf, MAX(ultimo_dia_semana) AS ultimo_dia_semana,
    CAST(COALESCE(SUM(testes_total), 0) AS BIGINT) AS testes_total,
    CAST(COALESCE(SUM(testes_negativos), 0) AS BIGINT) AS testes_negativos,
    CAST(COALESCE(SUM(testes_positivos), 0) AS BIGINT) AS testes_positivos,
    CAST(COALESCE(SUM(testes_inconclusivos), 0) AS BIGINT) AS testes_inconclusivos,
    CAST(COALESCE(SUM(casos_confirmados), 0) AS BIGINT) AS casos_confirmados
  FROM muni
  WHERE ultimo_dia_semana - 7 >= DATE '2020-03-01' AND ultimo_dia_semana <= DATE '2022-01-16'
    AND dayofweek(ultimo_dia_semana) = 6
  GROUP BY 1, 2, 3
), state AS (
  SELECT week_start, CAST(year((week_start) + 3) AS INTEGER) AS ano_epi, CAST((dayofyear((week_start) + 3) - 1) // 7 + 1 AS INTEGER) AS semana_epi, tipo_teste, uf, ultimo_dia_semana,
    testes_total, testes_negativos, testes_positivos, testes_inconclusivos, casos_confirmados,
    testes_positivos + testes_negativos + testes_inconclusivos AS testes_com_resultado,
    (CASE WHEN (testes_positivos + testes_negativos + testes_inconclusivos) <> 0 THEN CAST((testes_positivos) AS DOUBLE) / CAST((testes_positivos + testes_negativos + testes_inconclusivos) AS DOUBLE) END) AS testes_taxa_positivo
  FROM st
), dd AS (
  SELECT state AS uf, CAST((date) - CAST(dayofweek((date)) AS INTEGER) AS DATE) AS week_start, newCases, newDeaths, totalCases, deaths FROM state_daily_cases WHERE state <> 'TOTAL'
), w AS (
  SELECT week_start, uf, CAST(COALESCE(SUM(newCases), 0) AS BIGINT) AS casos, CAST(COALESCE(SUM(newDeaths), 0) AS BIGINT) AS obitos,
    MAX(totalCases) AS casos_acumulado, MAX(deaths) AS obitos_acumulado
  FROM dd GROUP BY ALL
), wlag AS (
  SELECT *, LAG(casos) OVER (PARTITION BY uf ORDER BY week_start) AS prev_casos,
    LAG(obitos) OVER (PARTITION BY uf ORDER BY week_start) AS prev_obitos
  FROM w
), p AS (SELECT state AS uf, MIN(region) AS regiao, CAST(COALESCE(SUM(pop2019), 0) AS BIGINT) AS populacao FROM population_estimates GROUP BY 1), j AS (
  SELECT wlag.*, p.regiao, p.populacao FROM wlag LEFT JOIN p ON p.uf = wlag.uf
), r AS (
  SELECT *, (CASE WHEN (100000.0 * casos) IS NULL OR (populacao) IS NULL THEN NULL WHEN CAST((populacao) AS DOUBLE) = 0 THEN (CASE WHEN (100000.0 * casos) > 0 THEN CAST('Infinity' AS DOUBLE) WHEN (100000.0 * casos) < 0 THEN CAST('-Infinity' AS DOUBLE) END) WHEN isnan(CAST((100000.0 * casos) AS DOUBLE) / CAST((populacao) AS DOUBLE)) THEN NULL ELSE CAST((100000.0 * casos) AS DOUBLE) / CAST((populacao) AS DOUBLE) END) AS incidencia, (CASE WHEN (100000.0 * obitos) IS NULL OR (populacao) IS NULL THEN NULL WHEN CAST((populacao) AS DOUBLE) = 0 THEN (CASE WHEN (100000.0 * obitos) > 0 THEN CAST('Infinity' AS DOUBLE) WHEN (100000.0 * obitos) < 0 THEN CAST('-Infinity' AS DOUBLE) END) WHEN isnan(CAST((100000.0 * obitos) AS DOUBLE) / CAST((populacao) AS DOUBLE)) THEN NULL ELSE CAST((100000.0 * obitos) AS DOUBLE) / CAST((populacao) AS DOUBLE) END) AS mortalidade,
    (CASE WHEN (100000.0 * casos_acumulado) IS NULL OR (populacao) IS NULL THEN NULL WHEN CAST((populacao) AS DOUBLE) = 0 THEN (CASE WHEN (100000.0 * casos_acumulado) > 0 THEN CAST('Infinity' AS DOUBLE) WHEN (100000.0 * casos_acumulado) < 0 THEN CAST('-Infinity' AS DOUBLE) END) WHEN isnan(CAST((100000.0 * casos_acumulado) AS DOUBLE) / CAST((populacao) AS DOUBLE)) THEN NULL ELSE CAST((100000.0 * casos_acumulado) AS DOUBLE) / CAST((populacao) AS DOUBLE) END) AS incidencia_acumulado, (CASE WHEN (100000.0 * obitos_acumulado) IS NULL OR (populacao) IS NULL THEN NULL WHEN CAST((populacao) AS DOUBLE) = 0 THEN (CASE WHEN (100000.0 * obitos_acumulado) > 0 THEN CAST('Infinity' AS DOUBLE) WHEN (100000.0 * obitos_acumulado) < 0 THEN CAST('-Infinity' AS DOUBLE) END) WHEN isnan(CAST((100000.0 * obitos_acumulado) AS DOUBLE) / CAST((populacao) AS DOUBLE)) THEN NULL ELSE CAST((100000.0 * obitos_acumulado) AS DOUBLE) / CAST((populacao) AS DOUBLE) END) AS mortalidade_acumulado,
    (CASE WHEN (100000.0 * prev_casos) IS NULL OR (populacao) IS NULL THEN NULL WHEN CAST((populacao) AS DOUBLE) = 0 THEN (CASE WHEN (100000.0 * prev_casos) > 0 THEN CAST('Infinity' AS DOUBLE) WHEN (100000.0 * prev_casos) < 0 THEN CAST('-Infinity' AS DOUBLE) END) WHEN isnan(CAST((100000.0 * prev_casos) AS DOUBLE) / CAST((populacao) AS DOUBLE)) THEN NULL ELSE CAST((100000.0 * prev_casos) AS DOUBLE) / CAST((populacao) AS DOUBLE) END) AS prev_inc, (CASE WHEN (100000.0 * prev_obitos) IS NULL OR (populacao) IS NULL THEN NULL WHEN CAST((populacao) AS DOUBLE) = 0 THEN (CASE WHEN (100000.0 * prev_obitos) > 0 THEN CAST('Infinity' AS DOUBLE) WHEN (100000.0 * prev_obitos) < 0 THEN CAST('-Infinity' AS DOUBLE) END) WHEN isnan(CAST((100000.0 * prev_obitos) AS DOUBLE) / CAST((populacao) AS DOUBLE)) THEN NULL ELSE CAST((100000.0 * prev_obitos) AS DOUBLE) / CAST((populacao) AS DOUBLE) END) AS prev_mort
  FROM j
), evo AS (
  SELECT week_start, CAST(year((week_start) + 3) AS INTEGER) AS ano_epi, CAST((dayofyear((week_start) + 3) - 1) // 7 + 1 AS INTEGER) AS semana_epi, uf, regiao, populacao, casos, obitos,
    casos_acumulado, obitos_acumulado, incidencia, mortalidade, incidencia_acumulado, mortalidade_acumulado,
    (CASE WHEN (incidencia - prev_inc) IS NULL OR (prev_inc) IS NULL THEN NULL WHEN CAST((prev_inc) AS DOUBLE) = 0 THEN (CASE WHEN (incidencia - prev_inc) > 0 THEN CAST('Infinity' AS DOUBLE) WHEN (incidencia - prev_inc) < 0 THEN CAST('-Infinity' AS DOUBLE) END) WHEN isnan(CAST((incidencia - prev_inc) AS DOUBLE) / CAST((prev_inc) AS DOUBLE)) THEN NULL ELSE CAST((incidencia - prev_inc) AS DOUBLE) / CAST((prev_inc) AS DOUBLE) END) AS incidencia_variacao, (CASE WHEN (mortalidade - prev_mort) IS NULL OR (prev_mort) IS NULL THEN NULL WHEN CAST((prev_mort) AS DOUBLE) = 0 THEN (CASE WHEN (mortalidade - prev_mort) > 0 THEN CAST('Infinity' AS DOUBLE) WHEN (mortalidade - prev_mort) < 0 THEN CAST('-Infinity' AS DOUBLE) END) WHEN isnan(CAST((mortalidade - prev_mort) AS DOUBLE) / CAST((prev_mort) AS DOUBLE)) THEN NULL ELSE CAST((mortalidade - prev_mort) AS DOUBLE) / CAST((prev_mort) AS DOUBLE) END) AS mortalidade_variacao
  FROM r
), t AS (
  SELECT week_start, uf, testes_com_resultado, testes_taxa_positivo FROM state WHERE tipo_teste = 'RT-PCR' AND uf IS NOT NULL
)
SELECT COALESCE(t.week_start, evo.week_start) AS week_start, COALESCE(t.uf, evo.uf) AS uf, t.testes_com_resultado, t.testes_taxa_positivo,
  evo.incidencia, evo.mortalidade
FROM t FULL OUTER JOIN evo ON t.uf = evo.uf AND t.week_start = evo.week_start
