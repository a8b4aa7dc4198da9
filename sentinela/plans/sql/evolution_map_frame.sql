WITH d AS (
  SELECT state AS uf, CAST((date) - CAST(dayofweek((date)) AS INTEGER) AS DATE) AS week_start, newCases, newDeaths, totalCases, deaths FROM state_daily_cases WHERE state <> 'TOTAL'
), w AS (
  SELECT week_start, uf, CAST(COALESCE(SUM(newCases), 0) AS BIGINT) AS casos, CAST(COALESCE(SUM(newDeaths), 0) AS BIGINT) AS obitos,
    MAX(totalCases) AS casos_acumulado, MAX(deaths) AS obitos_acumulado
  FROM d GROUP BY ALL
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
)
SELECT e.week_start, e.ano_epi, e.semana_epi, e.uf, e.incidencia, e.mortalidade, 'semana ' || CAST(e.semana_epi AS VARCHAR) AS semana_epi_str, s.geom
FROM evo e LEFT JOIN state_shapes s ON s.abbrev_state = e.uf
WHERE e.week_start BETWEEN DATE '2021-12-19' AND DATE '2021-12-26'
