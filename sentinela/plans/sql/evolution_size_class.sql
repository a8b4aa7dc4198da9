WITH c AS (
  SELECT * FROM place_daily_cases WHERE place_type = 'city' AND starts_with(city_ibge_code, '2')
), p AS (
  SELECT city_ibge_code, MAX(estimated_population_2019) AS populacao FROM c GROUP BY 1
), cls AS (
  SELECT city_ibge_code, populacao, (CASE WHEN populacao < 10000 THEN 'Menor que 10 mil' WHEN populacao < 20000 THEN '10 a 20 mil'
    WHEN populacao < 100000 THEN '20 a 100 mil' WHEN populacao IS NOT NULL THEN 'Acima de 100 mil' END) AS porte FROM p WHERE populacao IS NOT NULL
), cp AS (
  SELECT porte, CAST(SUM(populacao) AS BIGINT) AS populacao_porte FROM cls GROUP BY 1
), dly AS (
  SELECT cls.porte, c.date AS data, CAST(COALESCE(SUM(new_confirmed), 0) AS BIGINT) AS casos, CAST(COALESCE(SUM(new_deaths), 0) AS BIGINT) AS obitos
  FROM c JOIN cls USING (city_ibge_code) GROUP BY 1, 2
), r AS (
  SELECT dly.*, cp.populacao_porte, (CASE WHEN (100000.0 * casos) IS NULL OR (populacao_porte) IS NULL THEN NULL WHEN CAST((populacao_porte) AS DOUBLE) = 0 THEN (CASE WHEN (100000.0 * casos) > 0 THEN CAST('Infinity' AS DOUBLE) WHEN (100000.0 * casos) < 0 THEN CAST('-Infinity' AS DOUBLE) END) WHEN isnan(CAST((100000.0 * casos) AS DOUBLE) / CAST((populacao_porte) AS DOUBLE)) THEN NULL ELSE CAST((100000.0 * casos) AS DOUBLE) / CAST((populacao_porte) AS DOUBLE) END) AS incidencia, (CASE WHEN (100000.0 * obitos) IS NULL OR (populacao_porte) IS NULL THEN NULL WHEN CAST((populacao_porte) AS DOUBLE) = 0 THEN (CASE WHEN (100000.0 * obitos) > 0 THEN CAST('Infinity' AS DOUBLE) WHEN (100000.0 * obitos) < 0 THEN CAST('-Infinity' AS DOUBLE) END) WHEN isnan(CAST((100000.0 * obitos) AS DOUBLE) / CAST((populacao_porte) AS DOUBLE)) THEN NULL ELSE CAST((100000.0 * obitos) AS DOUBLE) / CAST((populacao_porte) AS DOUBLE) END) AS mortalidade
  FROM dly JOIN cp USING (porte)
)
SELECT porte, data, populacao_porte, casos, obitos, incidencia, mortalidade,
  CASE WHEN COUNT(*) OVER w = 7 THEN AVG(casos) OVER w END AS casos_media7,
  CASE WHEN COUNT(*) OVER w = 7 THEN AVG(obitos) OVER w END AS obitos_media7,
  CASE WHEN COUNT(*) OVER w = 7 THEN AVG(incidencia) OVER w END AS incidencia_media7,
  CASE WHEN COUNT(*) OVER w = 7 THEN AVG(mortalidade) OVER w END AS mortalidade_media7
FROM r WINDOW w AS (PARTITION BY porte ORDER BY data ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
