WITH c AS (
  SELECT notificacao_id, arquivo, (CASE WHEN regexp_full_match((dataNotificacao), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?') THEN TRY_CAST(substr((dataNotificacao), 1, 10) AS DATE) END) AS d, municipioIBGE AS m FROM test_notifications
)
SELECT notificacao_id, arquivo,
  CASE WHEN d IS NULL THEN 'bad_date' WHEN d < DATE '2020-03-01' OR d > DATE '2022-01-16' THEN 'date_out_of_range'
       WHEN m IS NULL OR NOT regexp_full_match(m, '[0-9]{7}') THEN 'bad_municipality' END AS reason
FROM c
WHERE d IS NULL OR d < DATE '2020-03-01' OR d > DATE '2022-01-16' OR m IS NULL OR NOT regexp_full_match(m, '[0-9]{7}')
