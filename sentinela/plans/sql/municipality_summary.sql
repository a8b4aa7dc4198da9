SELECT ibgeID AS ibge_id, MIN(date) FILTER (WHERE newCases > 0) AS data_primeiro_caso,
  MIN(date) FILTER (WHERE newDeaths > 0) AS data_primeiro_obito, MAX(date) AS data_ultima_atualizacao,
  CAST(CASE WHEN COUNT(newCases) = COUNT(*) THEN SUM(newCases) END AS BIGINT) AS total_casos,
  CAST(CASE WHEN COUNT(newDeaths) = COUNT(*) THEN SUM(newDeaths) END AS BIGINT) AS total_obitos
FROM city_daily_cases WHERE length(ibgeID) > 2 GROUP BY ibgeID
