WITH kept AS (
  SELECT *, (CASE WHEN regexp_full_match((dataNotificacao), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?') THEN TRY_CAST(substr((dataNotificacao), 1, 10) AS DATE) END) AS data FROM test_notifications
), kept2 AS (
  SELECT * FROM kept
  WHERE data BETWEEN DATE '2020-03-01' AND DATE '2022-01-16'
    AND (evolucaoCaso IS NULL OR evolucaoCaso <> 'Cancelado')
), w AS (
  SELECT estado, CAST(data - CAST(dayofweek(data) AS INTEGER) AS DATE) AS week_start, CAST(timezone('UTC', recebido_em) AS DATE) AS received FROM kept2
), r AS (
  SELECT estado, week_start, CAST(date_diff('day', week_start, DATE '2022-01-16') / 7 - 1 AS INTEGER) AS age,
    CASE WHEN received < week_start THEN 0 ELSE date_diff('day', week_start, received) // 7 END AS delay
  FROM w WHERE week_start < DATE '2022-01-16' AND received < DATE '2022-01-16'
), c AS (
  SELECT estado, week_start, age, delay, COUNT(*) AS n FROM r GROUP BY ALL
), f AS (
  SELECT estado, d, SUM(n) FILTER (WHERE delay <= d) AS upto, SUM(n) FILTER (WHERE delay <= d - 1) AS before
  FROM c, range(1, 500) AS t(d) WHERE age >= d GROUP BY ALL
), factors AS (
  SELECT estado, d, CASE WHEN COALESCE(before, 0) = 0 THEN 1 ELSE COALESCE(upto, 0) / CAST(before AS DOUBLE) END AS factor FROM f
), weeks AS (
  SELECT estado, week_start, age, SUM(n) AS recebidas FROM c GROUP BY ALL
), grown AS (
  SELECT weeks.estado, week_start, recebidas, COALESCE(product(factor), 1) AS growth
  FROM weeks LEFT JOIN factors ON factors.estado IS NOT DISTINCT FROM weeks.estado AND d > age GROUP BY ALL
)
SELECT week_start, CAST(year(week_start + 3) AS INTEGER) AS ano_epi, CAST((dayofyear(week_start + 3) - 1) // 7 + 1 AS INTEGER) AS semana_epi, estado,
  CAST(recebidas AS BIGINT) AS recebidas, recebidas * growth AS estimadas, recebidas / (recebidas * growth) AS completude
FROM grown
