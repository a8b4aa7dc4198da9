"""Category labels and the rules that map raw values onto them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PCR = "RT-PCR"
RAPID = "Teste rápido"
OTHER_TESTS = "Outros"
RAPID_PREFIX = "TESTE RÁPIDO"
UNDEFINED_TYPE = "Indefinido"

# Outcome texts of the raw notification feed, matched exactly.
POSITIVE = "Positivo"
NEGATIVE = "Negativo"
INCONCLUSIVE = "Inconclusivo ou Indeterminado"
CANCELLED = "Cancelado"
CONFIRMED_PREFIX = "Confirma"

# Trend classes of weekly growth, from fall to rise.
TREND_STRONG_FALL = "redução forte (< -50%)"
TREND_FALL = "redução (< -15%)"
TREND_STABLE = "estável"
TREND_RISE = "aumento (> +15%)"
TREND_STRONG_RISE = "aumento forte (> +50%)"
TREND_LEVELS = [TREND_STRONG_FALL, TREND_FALL, TREND_STABLE, TREND_RISE, TREND_STRONG_RISE]

# Municipality size classes by population, smallest first, with upper bounds.
SIZE_LEVELS = ["Menor que 10 mil", "10 a 20 mil", "20 a 100 mil", "Acima de 100 mil"]
SIZE_CUTS = [10000, 20000, 100000]

# Legal natures of health facilities counted as public management (exact labels).
PUBLIC_LEGAL_NATURES = [
    "AUTARQUIA FEDERAL",
    "AUTARQUIA MUNICIPAL",
    "EMPRESA PUBLICA",
    "MUNICIPIO",
    "ORGAO PUBLICO DO PODER EXECUTIVO ESTADUAL OU DO DISTRITO FEDERAL",
]
PUBLIC = "Público"
PRIVATE = "Privado"

# Severe-case diagnosis classes (code 5 is COVID-19).
COVID_CODE = 5
DIAGNOSIS_COVID = "COVID-19"
DIAGNOSIS_OTHER = "Outros"
DIAGNOSIS_UNSPECIFIED = "Não especificado"
DIAGNOSIS_LEVELS = [DIAGNOSIS_COVID, DIAGNOSIS_OTHER, DIAGNOSIS_UNSPECIFIED]

ICU = "UTI"
NOT_ICU = "Não UTI"

# Status bands of report gauges on whole percentages: (lowest, highest, band).
SHARE_BANDS = [(0, 29, "danger"), (30, 59, "warning"), (60, 100, "success")]
POSITIVITY_BANDS = [(0, 10, "success"), (11, 20, "warning"), (21, 100, "danger")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def test_type_two_way(raw: Column | str) -> Column:
    """``RT-PCR`` stays, null stays null, everything else is a rapid test."""
    raw = _col(raw)
    return F.when(raw == PCR, F.lit(PCR)).when(raw.isNotNull(), F.lit(RAPID))


def test_type_three_way(raw: Column | str) -> Column:
    """``RT-PCR``, rapid tests by prefix, and ``Outros`` for the rest (null included)."""
    raw = _col(raw)
    return (
        F.when(raw == PCR, F.lit(PCR))
        .when(raw.startswith(RAPID_PREFIX), F.lit(RAPID))
        .otherwise(F.lit(OTHER_TESTS))
    )


def is_confirmed(result: Column | str, classification: Column | str) -> Column:
    """Positive result or a final classification starting with ``Confirma``."""
    return (_col(result) == POSITIVE) | _col(classification).startswith(CONFIRMED_PREFIX)


def trend_class(growth: Column | str) -> Column:
    """Five trend classes of a growth value; null, NaN and anything between are stable."""
    g = _col(growth)
    g = F.when(~F.isnan(g), g)
    return (
        F.when(g >= 0.5, F.lit(TREND_STRONG_RISE))
        .when(g >= 0.15, F.lit(TREND_RISE))
        .when(g <= -0.5, F.lit(TREND_STRONG_FALL))
        .when(g <= -0.15, F.lit(TREND_FALL))
        .otherwise(F.lit(TREND_STABLE))
    )


def size_class(population: Column | str) -> Column:
    """Municipality size class; null population gives a null class."""
    p = _col(population)
    expr = F.when(p < SIZE_CUTS[0], F.lit(SIZE_LEVELS[0]))
    for cut, label in zip(SIZE_CUTS[1:], SIZE_LEVELS[1:-1]):
        expr = expr.when(p < cut, F.lit(label))
    return expr.when(p.isNotNull(), F.lit(SIZE_LEVELS[-1]))


def management(legal_nature: Column | str, public_natures=PUBLIC_LEGAL_NATURES) -> Column:
    """``Público`` for the listed legal natures (exact text), else ``Privado``."""
    return (
        F.when(_col(legal_nature).isin(list(public_natures)), F.lit(PUBLIC))
        .otherwise(F.lit(PRIVATE))
    )


def diagnosis_class(code: Column | str, unspecified_codes=()) -> Column:
    """5 is COVID-19, null (or a listed code) unspecified, every other code ``Outros``."""
    c = _col(code)
    unspecified = c.isNull()
    if unspecified_codes:
        unspecified = unspecified | c.isin(list(unspecified_codes))
    return (
        F.when(unspecified, F.lit(DIAGNOSIS_UNSPECIFIED))
        .when(c == COVID_CODE, F.lit(DIAGNOSIS_COVID))
        .otherwise(F.lit(DIAGNOSIS_OTHER))
    )


def icu_class(code: Column | str) -> Column:
    """1 is ICU; anything else, null included, is not ICU."""
    return F.when(_col(code) == 1, F.lit(ICU)).otherwise(F.lit(NOT_ICU))


def band(percent: Column | str, bands) -> Column:
    """Status band of a whole percentage; null or out-of-range gives null."""
    p = _col(percent)
    expr = None
    for lo, hi, label in bands:
        cond = (p >= lo) & (p <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def restrict_to_levels(x: Column | str, levels, fill: str | None = None) -> Column:
    """Optionally fill nulls, then keep only values in ``levels`` (others become null)."""
    x = _col(x)
    if fill is not None:
        x = F.coalesce(x, F.lit(fill))
    return F.when(x.isin(list(levels)), x)


def level_position(x: Column | str, levels) -> Column:
    """1-based position of ``x`` in a declared level list; unknown values give null."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), _col(x)), F.lit(0)).cast(
        "int"
    )
