WITH kept AS (
  SELECT *, (CASE WHEN regexp_full_match((dataNotificacao), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?') THEN TRY_CAST(substr((dataNotificacao), 1, 10) AS DATE) END) AS data FROM test_notifications
), kept2 AS (
  SELECT * FROM kept
  WHERE data BETWEEN DATE '2020-03-01' AND DATE '2022-01-16'
    AND (evolucaoCaso IS NULL OR evolucaoCaso <> 'Cancelado')
), g AS (
  SELECT CAST((data) - CAST(dayofweek((data)) AS INTEGER) AS DATE) AS week_start, CAST(municipioIBGE AS VARCHAR) AS municipio_ibge, (CASE WHEN (tipoTeste) = 'RT-PCR' THEN 'RT-PCR' WHEN (tipoTeste) IS NOT NULL THEN 'Teste rápido' END) AS tipo_teste,
    MAX(data) AS ult, CAST(COUNT(*) AS BIGINT) AS testes_total,
    CAST(COUNT(*) FILTER (WHERE resultadoTeste = 'Negativo') AS BIGINT) AS testes_negativos,
    CAST(COUNT(*) FILTER (WHERE resultadoTeste = 'Positivo') AS BIGINT) AS testes_positivos,
    CAST(COUNT(*) FILTER (WHERE resultadoTeste = 'Inconclusivo ou Indeterminado') AS BIGINT) AS testes_inconclusivos, CAST(COUNT(*) FILTER (WHERE resultadoTeste = 'Positivo' OR starts_with(classificacaoFinal, 'Confirma')) AS BIGINT) AS casos_confirmados
  FROM kept2 WHERE regexp_matches(arquivo, '^dados-.*\.csv$') GROUP BY 1, 2, 3
), wl AS (
  SELECT week_start, MAX(ult) AS ultimo_dia_semana FROM g GROUP BY 1
), dim AS (
  SELECT CAST(id AS VARCHAR) AS municipio_ibge, nome AS municipio, microrregiao['mesorregiao']['UF']['sigla'] AS uf
  FROM municipality_registry
), muni AS (
  SELECT g.week_start, CAST(year((g.week_start) + 3) AS INTEGER) AS ano_epi, CAST((dayofyear((g.week_start) + 3) - 1) // 7 + 1 AS INTEGER) AS semana_epi, dim.municipio_ibge, g.tipo_teste,
    dim.municipio, dim.uf, wl.ultimo_dia_semana, g.testes_total, g.testes_negativos, g.testes_positivos,
    g.testes_inconclusivos, g.casos_confirmados
  FROM dim LEFT JOIN g ON g.municipio_ibge = dim.municipio_ibge LEFT JOIN wl ON wl.week_start = g.week_start
), st AS (
  SELECT week_start, tipo_teste, uf, MAX(ultimo_dia_semana) AS ultimo_dia_semana,
    CAST(COALESCE(SUM(testes_total), 0) AS BIGINT) AS testes_total,
    CAST(COALESCE(SUM(testes_negativos), 0) AS BIGINT) AS testes_negativos,
    CAST(COALESCE(SUM(testes_positivos), 0) AS BIGINT) AS testes_positivos,
    CAST(COALESCE(SUM(testes_inconclusivos), 0) AS BIGINT) AS testes_inconclusivos,
    CAST(COALESCE(SUM(casos_confirmados), 0) AS BIGINT) AS casos_confirmados
  FROM muni
  WHERE ultimo_dia_semana - 7 >= DATE '2020-03-01' AND ultimo_dia_semana <= DATE '2022-01-16'
    AND dayofweek(ultimo_dia_semana) = 6
  GROUP BY 1, 2, 3
), state AS (
  SELECT week_start, CAST(year((week_start) + 3) AS INTEGER) AS ano_epi, CAST((dayofyear((week_start) + 3) - 1) // 7 + 1 AS INTEGER) AS semana_epi, tipo_teste, uf, ultimo_dia_semana,
    testes_total, testes_negativos, testes_positivos, testes_inconclusivos, casos_confirmados,
    testes_positivos + testes_negativos + testes_inconclusivos AS testes_com_resultado,
    (CASE WHEN (testes_positivos + testes_negativos + testes_inconclusivos) <> 0 THEN CAST((testes_positivos) AS DOUBLE) / CAST((testes_positivos + testes_negativos + testes_inconclusivos) AS DOUBLE) END) AS testes_taxa_positivo
  FROM st
)
, chosen AS (
  SELECT 'Todos' AS sel, * FROM state
  UNION ALL SELECT uf, * FROM state WHERE uf IS NOT NULL
), sums AS (
  SELECT sel, week_start, ano_epi, semana_epi, tipo_teste, SUM(testes_total) AS total, SUM(testes_com_resultado) AS resulted,
    SUM(testes_positivos) AS pos, SUM(testes_negativos) AS neg, SUM(testes_inconclusivos) AS inc
  FROM chosen GROUP BY ALL
), points AS (
  SELECT 'notificacoes' AS painel, sel, week_start, ano_epi, semana_epi, COALESCE(tipo_teste, 'Indefinido') AS categoria,
    CASE WHEN tipo_teste IS NULL THEN 1 WHEN tipo_teste = 'RT-PCR' THEN 3 ELSE 2 END AS posicao, total AS valor FROM sums
  UNION ALL SELECT 'positividade', sel, week_start, ano_epi, semana_epi, tipo_teste,
    CASE WHEN tipo_teste = 'RT-PCR' THEN 3 ELSE 2 END, CASE WHEN resulted > 0 THEN CAST(pos AS DOUBLE) / resulted END
    FROM sums WHERE tipo_teste IS NOT NULL
  UNION ALL SELECT 'resultados_pcr', sel, week_start, ano_epi, semana_epi, 'pendente', 1, total - resulted FROM sums WHERE tipo_teste = 'RT-PCR'
  UNION ALL SELECT 'resultados_pcr', sel, week_start, ano_epi, semana_epi, 'inconclusivo', 2, inc FROM sums WHERE tipo_teste = 'RT-PCR'
  UNION ALL SELECT 'resultados_pcr', sel, week_start, ano_epi, semana_epi, 'negativo', 3, neg FROM sums WHERE tipo_teste = 'RT-PCR'
  UNION ALL SELECT 'resultados_pcr', sel, week_start, ano_epi, semana_epi, 'positivo', 4, pos FROM sums WHERE tipo_teste = 'RT-PCR'
)
SELECT painel, sel AS uf, week_start, ano_epi, semana_epi, categoria, CAST(posicao AS INTEGER) AS posicao,
  CAST(row_number() OVER (PARTITION BY painel, sel, categoria ORDER BY week_start) AS INTEGER) AS ordem, CAST(valor AS DOUBLE) AS valor
FROM points
