WITH w AS (
  SELECT s, pow(s, 3) * exp(-0.8 * s) / SUM(pow(s, 3) * exp(-0.8 * s)) OVER () AS w FROM range(1, 15) t(s)
), c AS (
  SELECT city_ibge_code, date, greatest(MAX(new_confirmed), 0) AS casos FROM place_daily_cases GROUP BY ALL
), d AS (
  SELECT city_ibge_code, CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS data FROM c GROUP BY city_ibge_code
), p AS (
  SELECT c.city_ibge_code, c.date + CAST(s AS INTEGER) AS data, SUM(w * casos) AS pressao FROM c CROSS JOIN w GROUP BY ALL
), j AS (
  SELECT d.city_ibge_code, d.data, COALESCE(casos, 0) AS casos, COALESCE(pressao, 0) AS pressao
  FROM d LEFT JOIN c ON c.city_ibge_code = d.city_ibge_code AND c.date = d.data
  LEFT JOIN p ON p.city_ibge_code = d.city_ibge_code AND p.data = d.data
), s AS (
  SELECT city_ibge_code, data, CAST(SUM(casos) OVER v AS BIGINT) AS casos_7, SUM(pressao) OVER v AS pressao_7
  FROM j WINDOW v AS (PARTITION BY city_ibge_code ORDER BY data ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT *, CASE WHEN pressao_7 > 1e-9 THEN casos_7 / pressao_7 END AS rt FROM
  (SELECT city_ibge_code, data, casos_7, CASE WHEN pressao_7 > 1e-9 THEN pressao_7 ELSE 0 END AS pressao_7 FROM s)
