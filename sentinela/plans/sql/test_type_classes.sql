SELECT tipoTeste AS tipo_teste_bruto, (CASE WHEN (tipoTeste) = 'RT-PCR' THEN 'RT-PCR' WHEN (tipoTeste) IS NOT NULL THEN 'Teste rápido' END) AS classe2,
  (CASE WHEN tipoTeste = 'RT-PCR' THEN 'RT-PCR' WHEN starts_with(tipoTeste, 'TESTE RÁPIDO') THEN 'Teste rápido' ELSE 'Outros' END) AS classe3,
  CAST(COUNT(*) AS BIGINT) AS linhas
FROM test_notifications GROUP BY tipoTeste
