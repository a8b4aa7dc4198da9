SELECT CAST(id AS VARCHAR) AS municipio_ibge, nome AS municipio, microrregiao['mesorregiao']['UF']['sigla'] AS uf FROM municipality_registry
