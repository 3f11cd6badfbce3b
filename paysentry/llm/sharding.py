"""Place rows on weighted shards so that a change of weights moves as few rows as possible.

Shards hang in racks and racks in regions. Every node has a fixed number of
slots for its children. A row descends from the root: a hash of its key draws a
slot for the region, one for the rack in it and one for the shard. The shard takes
the row with a chance equal to its weight's share of the heaviest possible weight.
An empty slot takes none, and a row not taken starts again with the next hash. What
becomes of a draw depends on the drawn shard alone, so a new or heavier shard can
only pull rows to itself, and a lighter or removed one only gives its own away;
rows elsewhere, in its own rack too, stay where they are.

A row that no shard has taken after ATTEMPTS descents goes to the shard with the
smallest exponential draw, the smaller, the heavier the shard. That keeps the same law.

A null key is a key like any other. Rows with equal keys share a shard.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from paysentry.sources.tables import read_table

# region -> rack -> shard -> weight
Tree = dict[int, dict[int, dict[int, float]]]

SHARDS = 40
SHARDS_PER_RACK, RACKS_PER_REGION = 4, 4
SLOTS = (4, RACKS_PER_REGION, SHARDS_PER_RACK)  # regions, racks in a region, shards in a rack; other numbers place rows anew
ATTEMPTS = 12
RECORD_OVERHEAD = 16
IDS_PER_BLOCK = 1 << 14


def even_tree(shards: int) -> Tree:
    """Equal weights; racks and regions are filled one after the other."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        tree.setdefault(rack // RACKS_PER_REGION, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _slots(tree: Tree, slots: tuple[int, int, int]) -> dict[int, tuple[int, int, int, float]]:
    """The place and weight of the shard in each slot; slots are numbered through all racks and regions."""
    taken = {}
    for region, racks in tree.items():
        for rack, shards in racks.items():
            for shard, weight in shards.items():
                slot = (region % slots[0] * slots[1] + rack % slots[1]) * slots[2] + shard % slots[2]
                if slot in taken:
                    raise ValueError(f"shards {taken[slot][2]} and {shard} have the same slot; the tree needs more slots than {slots}")
                taken[slot] = region, rack, shard, weight
    return taken


def place(key: Column, tree: Tree, heaviest: float = 4.0, slots: tuple[int, int, int] = SLOTS) -> Column:
    """The struct (slot, region, rack, shard, weight) that the row with this key descends to.

    Weights are positive and at most `heaviest`. Two trees place rows alike only
    with the same `heaviest` and `slots`.
    """
    taken = _slots(tree, slots)
    if not all(0 < weight <= heaviest for *_, weight in taken.values()):
        raise ValueError(f"weights must be above 0 and at most {heaviest}")
    every = range(slots[0] * slots[1] * slots[2])
    chances = F.expr(f"array({', '.join(f'{taken[k][3] / heaviest if k in taken else 0.0!r}D' for k in every)})")

    def descend(attempt: int) -> Column:
        draw = F.xxhash64(key, F.lit(attempt))

        def digit(first_bit: int, choices: int) -> Column:
            return F.shiftrightunsigned(draw, first_bit).bitwiseAND(0xFFF) % choices

        slot = ((digit(52, slots[0]) * slots[1] + digit(40, slots[1])) * slots[2] + digit(28, slots[2])).cast("int")
        return F.when(draw.bitwiseAND((1 << 28) - 1) / float(1 << 28) < F.get(chances, slot), slot)

    def exponential(shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, shard["region"], shard["rack"], shard["shard"]), 11)
        return F.struct((-F.log((bits + 0.5) / float(1 << 53)) / shard["weight"]).alias("draw"), shard["slot"])

    def listed(which: Iterable[int]) -> Column:
        rows = ((k, *taken.get(k, (-1, -1, -1, 0.0))) for k in which)
        return F.expr("array(" + ", ".join(
            f"named_struct('slot', {k}, 'region', {region}, 'rack', {rack}, 'shard', {shard}, 'weight', {float(weight)!r}D)"
            for k, region, rack, shard, weight in rows) + ")")

    last = F.array_min(F.transform(listed(sorted(taken)), exponential))["slot"]
    return F.get(listed(every), F.coalesce(*map(descend, range(ATTEMPTS)), last))


def with_slots(placed: DataFrame, key: str, shard: str = "shard") -> DataFrame:
    """Add `slot`, each row's number within its shard, from 0 without gaps, in the order of `key` (an integer).

    Rows are numbered within blocks of consecutive keys; a block starts after
    the rows of all earlier blocks of its shard, counted beforehand. So no task
    sorts a whole shard.
    """
    blocks = placed.withColumn("_block", F.coalesce(F.floor(F.col(key) / IDS_PER_BLOCK), F.lit(-1 << 62)))
    starts = (blocks.groupBy(shard, "_block").agg(F.count("*").alias("_rows"))
              .withColumn("_start", F.sum("_rows").over(Window.partitionBy(shard).orderBy("_block")) - F.col("_rows"))
              .drop("_rows"))
    within = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(key)) - 1
    return (blocks.withColumn("slot", within.cast("long")).join(starts, [shard, "_block"])
            .withColumn("slot", F.col("slot") + F.col("_start")).drop("_block", "_start"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, its slot there, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    placed = read_table(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        place(F.col("doc_id"), even_tree(SHARDS), heaviest=1.0)["shard"].alias("shard"),
        place(F.col("doc_id"), even_tree(SHARDS + 1), heaviest=1.0)["shard"].alias("grown_shard"))
    return with_slots(placed, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
