WITH kept AS (
  SELECT *, (CASE WHEN regexp_full_match((dataNotificacao), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?') THEN TRY_CAST(substr((dataNotificacao), 1, 10) AS DATE) END) AS data FROM test_notifications
), k2 AS (SELECT * FROM kept WHERE data BETWEEN DATE '2020-03-01' AND DATE '2022-01-16'),
g AS (
  SELECT arquivo, CAST((data) - CAST(dayofweek((data)) AS INTEGER) AS DATE) AS week_start, CAST(municipioIBGE AS VARCHAR) AS municipio_ibge,
    (CASE WHEN tipoTeste = 'RT-PCR' THEN 'RT-PCR' WHEN starts_with(tipoTeste, 'TESTE RÁPIDO') THEN 'Teste rápido' ELSE 'Outros' END) AS tipo_teste,
    MAX(data) AS ult, CAST(COUNT(*) AS BIGINT) AS testes_total,
    CAST(COUNT(*) FILTER (WHERE resultadoTeste = 'Negativo') AS BIGINT) AS testes_negativos,
    CAST(COUNT(*) FILTER (WHERE resultadoTeste = 'Positivo') AS BIGINT) AS testes_positivos,
    CAST(COUNT(*) FILTER (WHERE resultadoTeste = 'Inconclusivo ou Indeterminado') AS BIGINT) AS testes_inconclusivos
  FROM k2 GROUP BY 1, 2, 3, 4
), wl AS (SELECT arquivo, week_start, MAX(ult) AS ultimo_dia_semana FROM g GROUP BY 1, 2), dim AS (
  SELECT CAST(id AS VARCHAR) AS municipio_ibge, nome AS municipio, microrregiao['mesorregiao']['UF']['sigla'] AS uf
  FROM municipality_registry
)
SELECT g.arquivo, g.week_start, CAST(year((g.week_start) + 3) AS INTEGER) AS ano_epi, CAST((dayofyear((g.week_start) + 3) - 1) // 7 + 1 AS INTEGER) AS semana_epi, g.municipio_ibge, g.tipo_teste,
  dim.municipio, dim.uf, wl.ultimo_dia_semana, g.testes_total, g.testes_negativos, g.testes_positivos, g.testes_inconclusivos
FROM g LEFT JOIN dim ON g.municipio_ibge = dim.municipio_ibge JOIN wl ON wl.arquivo = g.arquivo AND wl.week_start = g.week_start
