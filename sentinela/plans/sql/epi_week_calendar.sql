WITH d AS (SELECT DISTINCT (CASE WHEN regexp_full_match((dataNotificacao), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?') THEN TRY_CAST(substr((dataNotificacao), 1, 10) AS DATE) END) AS data FROM test_notifications)
SELECT data, CAST((data) - CAST(dayofweek((data)) AS INTEGER) AS DATE) AS week_start, CAST(year((CAST((data) - CAST(dayofweek((data)) AS INTEGER) AS DATE)) + 3) AS INTEGER) AS ano_epi, CAST((dayofyear((CAST((data) - CAST(dayofweek((data)) AS INTEGER) AS DATE)) + 3) - 1) // 7 + 1 AS INTEGER) AS semana_epi FROM d WHERE data IS NOT NULL
