WITH p AS (
  SELECT city_ibge_code, MAX(estimated_population_2019) AS populacao FROM place_daily_cases WHERE place_type = 'city' GROUP BY 1
)
SELECT city_ibge_code, populacao, (CASE WHEN populacao < 10000 THEN 'Menor que 10 mil' WHEN populacao < 20000 THEN '10 a 20 mil'
    WHEN populacao < 100000 THEN '20 a 100 mil' WHEN populacao IS NOT NULL THEN 'Acima de 100 mil' END) AS porte FROM p
