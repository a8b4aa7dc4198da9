SELECT ibge_id, data_ultima_atualizacao, MAX(data_ultima_atualizacao) OVER () AS snapshot_date FROM (
  SELECT ibgeID AS ibge_id, MAX(date) AS data_ultima_atualizacao FROM city_daily_cases WHERE length(ibgeID) > 2 GROUP BY 1)
