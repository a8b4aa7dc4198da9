"""Municipality and population dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.numeric import sum0
from sentinela.sources.text_files import flatten_struct

# Path of each flattened column inside one nested registry record.
REGISTRY_PATHS = {
    "municipio_ibge": "id",
    "municipio": "nome",
    "uf": "microrregiao.mesorregiao.UF.sigla",
}

# The part of the registry service's nested records that the dimension needs.
REGISTRY_SCHEMA = "id bigint, nome string, microrregiao struct<mesorregiao: struct<UF: struct<sigla: string>>>"


def municipality_dimension(registry: DataFrame) -> DataFrame:
    """Code (decimal text), name and state abbreviation of every registry record."""
    flat = flatten_struct(registry, REGISTRY_PATHS)
    return flat.select(
        F.col("municipio_ibge").cast("string").alias("municipio_ibge"),
        F.col("municipio").cast("string").alias("municipio"),
        F.col("uf").cast("string").alias("uf"),
    )


def population_by_state(population: DataFrame) -> DataFrame:
    """Population and number of rows per region and state (every row counts)."""
    return population.groupBy(F.col("region").alias("regiao"), F.col("state").alias("uf")).agg(
        sum0("pop2019").alias("populacao"), F.count(F.lit(1)).alias("municipios")
    )


def state_population(population: DataFrame) -> DataFrame:
    """One row per state: its region and the sum of its municipalities' population."""
    return population.groupBy(F.col("state").alias("uf")).agg(
        F.min("region").alias("regiao"), sum0("pop2019").alias("populacao")
    )


def population_lookup_gaps(registry: DataFrame, population: DataFrame) -> DataFrame:
    """Codes with a lookup problem between the registry and the population table.

    ``sem_populacao``: registry code without a population row;
    ``fora_do_registro``: population code absent from the registry;
    ``repetido``: population code on more than one row.
    """
    reg = registry.select(F.col("id").cast("string").alias("codigo")).distinct()
    pop = population.select(F.col("ibge").cast("string").alias("codigo"))
    pop_codes = pop.distinct()
    missing_pop = reg.join(pop_codes, "codigo", "left_anti").withColumn("problema", F.lit("sem_populacao"))
    outside = pop_codes.join(reg, "codigo", "left_anti").withColumn("problema", F.lit("fora_do_registro"))
    repeated = (
        pop.groupBy("codigo")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("codigo", F.lit("repetido").alias("problema"))
    )
    return missing_pop.unionByName(outside).unionByName(repeated)
