WITH r AS (SELECT DISTINCT CAST(id AS VARCHAR) AS codigo FROM municipality_registry),
p AS (SELECT ibge AS codigo FROM population_estimates)
SELECT codigo, 'sem_populacao' AS problema FROM r WHERE codigo NOT IN (SELECT codigo FROM p)
UNION ALL SELECT DISTINCT codigo, 'fora_do_registro' FROM p WHERE codigo NOT IN (SELECT codigo FROM r)
UNION ALL SELECT codigo, 'repetido' FROM p GROUP BY codigo HAVING COUNT(*) > 1
