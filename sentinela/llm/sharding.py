"""Sharding along a Hilbert curve, so that files can be skipped by several columns.

Source, language and size of a document are cut into 16 steps each. The cell of
a document lies somewhere on a Hilbert curve through all 16 x 16 x 16 cells, and
the documents in curve order are cut into runs of equal length. Neighbours on
the curve are neighbours in every column, so each shard covers a narrow range of
all three and a filter on any of them skips most files.

Everything is DataFrame expressions. No global sort is needed: documents are
counted per cell and hash slice, the counts are summed up in curve order, and
only slices are sorted, however many documents share a cell.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.llm.common import whole_text

BITS = 4
SLICES = 1024


def curve_position(point: tuple[int, ...], bits: int = BITS) -> int:
    """Index of a grid point on the Hilbert curve through a cube with sides of ``2 ** bits``.

    Every level of the curve is a turned or mirrored copy of the one above. The
    turns are undone from the highest bit down; then the bits form a Gray code.
    """
    x = list(point)
    for level in reversed(range(1, bits)):
        below = (1 << level) - 1
        for axis in range(len(x)):
            if x[axis] >> level & 1:
                x[0] ^= below
            else:
                swapped = (x[0] ^ x[axis]) & below
                x[0] ^= swapped
                x[axis] ^= swapped
    gray = 0
    for bit in reversed(range(bits)):
        for value in x:
            gray = gray << 1 | value >> bit & 1
    position = 0
    while gray:
        position ^= gray
        gray >>= 1
    return position


def _steps(docs: DataFrame, column: str) -> DataFrame:
    """Each value of a column with its step from 0 to 15, by the rows that sort before it."""
    counts = docs.groupBy(F.col(column).alias(f"{column}_value")).agg(F.count("*").alias("rows"))
    order = Window.orderBy(F.col(f"{column}_value").asc_nulls_last())
    before = F.sum("rows").over(order) - F.col("rows")
    step = F.floor((1 << BITS) * before / F.sum("rows").over(Window.partitionBy()))
    return counts.select(f"{column}_value", step.cast("int").alias(f"{column}_step"))


def _curve() -> Column:
    """Positions of all cells as one constant array."""
    cells = [curve_position(p) for p in product(range(1 << BITS), repeat=3)]
    return F.from_json(F.lit(str(cells)), "array<int>")


def shards(docs: DataFrame, count: int = 16) -> DataFrame:
    """Place every document in one of ``count`` shards whose numbers of rows differ by one at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``law``
    (``rows``), ``shard``, ``slot`` (its place there from 0), ``grown_shard``
    (null) and ``curve``. A null text counts as empty; null sources and
    languages sort last.
    """
    text = whole_text().cast("binary")
    rows = docs.select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    for column in ("source", "lang"):
        steps = _steps(docs, column)
        rows = rows.join(steps, F.col(column).eqNullSafe(F.col(f"{column}_value")))
    size_step = F.least(F.floor(F.log2("size")), F.lit((1 << BITS) - 1)).cast("int")
    side = 1 << BITS
    cell = (F.col("source_step") * side + F.col("lang_step")) * side + size_step
    mixed = F.xxhash64("doc_id")
    rows = rows.select(
        "doc_id", "size", "text_crc32",
        F.element_at(_curve(), cell + 1).alias("curve"),
        F.pmod(mixed, F.lit(SLICES)).alias("slice"),
    )
    slices = rows.groupBy("curve", "slice").agg(F.count("*").alias("rows"))
    cells = slices.groupBy(F.col("curve").alias("cell")).agg(F.sum("rows").alias("cell_rows"))
    cells = cells.select(
        "cell",
        (F.sum("cell_rows").over(Window.orderBy("cell")) - F.col("cell_rows")).alias("cell_start"),
        F.sum("cell_rows").over(Window.partitionBy()).alias("total"),
    )
    inside = F.sum("rows").over(Window.partitionBy("curve").orderBy("slice")) - F.col("rows")
    starts = slices.withColumn("inside", inside).join(cells, F.col("curve") == F.col("cell")).select(
        "curve", "slice", (F.col("cell_start") + F.col("inside")).alias("start"), "total"
    )
    place = F.row_number().over(Window.partitionBy("curve", "slice").orderBy("doc_id", "text_crc32", "size")) - 1
    ranked = rows.join(starts, ["curve", "slice"]).withColumn("rank", F.col("start") + place)
    shard = F.floor(F.col("rank") * count / F.col("total"))
    ranked = ranked.withColumn("shard", shard)
    slot = F.col("rank") - F.ceil(F.col("shard") * F.col("total") / count)
    return ranked.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        slot.cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def write_shards(docs: DataFrame, path: str, count: int = 16) -> None:
    """Write the documents to one folder per shard, in curve order, for readers that skip files."""
    places = shards(docs, count).select(F.col("doc_id").alias("placed"), "shard", "slot")
    placed = docs.join(places, docs["doc_id"].eqNullSafe(places["placed"])).drop("placed")
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.drop("slot").write.partitionBy("shard").parquet(path)
