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
), wt0 AS (
  SELECT week_start, tipo_teste,
    CAST(COALESCE(SUM(testes_total), 0) AS BIGINT) AS testes_total,
    CAST(COALESCE(SUM(testes_negativos), 0) AS BIGINT) AS testes_negativos,
    CAST(COALESCE(SUM(testes_positivos), 0) AS BIGINT) AS testes_positivos,
    CAST(COALESCE(SUM(testes_inconclusivos), 0) AS BIGINT) AS testes_inconclusivos,
    CAST(COALESCE(SUM(casos_confirmados), 0) AS BIGINT) AS casos_confirmados,
    CAST(COALESCE(SUM(testes_com_resultado), 0) AS BIGINT) AS testes_com_resultado
  FROM state WHERE week_start BETWEEN DATE '2020-03-01' AND DATE '2021-12-26'
  GROUP BY 1, 2
), wt AS (
  SELECT week_start, CAST(year((week_start) + 3) AS INTEGER) AS ano_epi, CAST((dayofyear((week_start) + 3) - 1) // 7 + 1 AS INTEGER) AS semana_epi, tipo_teste, testes_total, testes_negativos,
    testes_positivos, testes_inconclusivos, casos_confirmados, testes_com_resultado,
    (CASE WHEN (testes_com_resultado) <> 0 THEN CAST((testes_positivos) AS DOUBLE) / CAST((testes_com_resultado) AS DOUBLE) END) AS testes_taxa_positivo
  FROM wt0
), kp AS (
  SELECT
    CAST(COALESCE(SUM(testes_total), 0) AS BIGINT) AS notificacoes,
    CAST(COALESCE(SUM(testes_total) FILTER (WHERE tipo_teste IS NOT NULL), 0) AS BIGINT) AS testes_tipados,
    CAST(COALESCE(SUM(casos_confirmados), 0) AS BIGINT) AS casos_confirmados,
    CAST(COALESCE(SUM(testes_total) FILTER (WHERE tipo_teste = 'RT-PCR'), 0) AS BIGINT) AS pcr_total,
    CAST(COALESCE(SUM(testes_com_resultado) FILTER (WHERE tipo_teste = 'RT-PCR'), 0) AS BIGINT) AS pcr_com_resultado,
    CAST(COALESCE(SUM(testes_positivos) FILTER (WHERE tipo_teste = 'RT-PCR'), 0) AS BIGINT) AS pcr_positivos,
    CAST(COALESCE(SUM(testes_com_resultado), 0) AS BIGINT) AS com_resultado,
    CAST(COALESCE(SUM(testes_positivos), 0) AS BIGINT) AS positivos
  FROM wt
), r AS (
  SELECT *, (CASE WHEN (testes_tipados) <> 0 THEN CAST((pcr_total) AS DOUBLE) / CAST((testes_tipados) AS DOUBLE) END) AS pcr_share, (CASE WHEN (pcr_total) <> 0 THEN CAST((pcr_total - pcr_com_resultado) AS DOUBLE) / CAST((pcr_total) AS DOUBLE) END) AS pcr_pendente,
    (CASE WHEN (pcr_com_resultado) <> 0 THEN CAST((pcr_positivos) AS DOUBLE) / CAST((pcr_com_resultado) AS DOUBLE) END) AS pcr_positividade FROM kp
)
SELECT notificacoes, testes_tipados, casos_confirmados, pcr_total, pcr_share, pcr_pendente, pcr_positividade,
  (CASE WHEN round_even((pcr_share) * 100, 0) BETWEEN 0 AND 29 THEN 'danger' WHEN round_even((pcr_share) * 100, 0) BETWEEN 30 AND 59 THEN 'warning' WHEN round_even((pcr_share) * 100, 0) BETWEEN 60 AND 100 THEN 'success' END) AS pcr_share_faixa, (CASE WHEN round_even((pcr_pendente) * 100, 0) BETWEEN 0 AND 29 THEN 'danger' WHEN round_even((pcr_pendente) * 100, 0) BETWEEN 30 AND 59 THEN 'warning' WHEN round_even((pcr_pendente) * 100, 0) BETWEEN 60 AND 100 THEN 'success' END) AS pcr_pendente_faixa,
  (CASE WHEN round_even((pcr_positividade) * 100, 0) BETWEEN 0 AND 10 THEN 'success' WHEN round_even((pcr_positividade) * 100, 0) BETWEEN 11 AND 20 THEN 'warning' WHEN round_even((pcr_positividade) * 100, 0) BETWEEN 21 AND 100 THEN 'danger' END) AS pcr_positividade_faixa
FROM r
