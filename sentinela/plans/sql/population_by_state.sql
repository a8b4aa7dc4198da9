SELECT region AS regiao, state AS uf, CAST(COALESCE(SUM(pop2019), 0) AS BIGINT) AS populacao, CAST(COUNT(*) AS BIGINT) AS municipios
FROM population_estimates GROUP BY 1, 2
