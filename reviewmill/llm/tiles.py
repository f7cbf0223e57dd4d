"""Pairwise comparison within arbitrarily large groups, using tasks of bounded size.

Group members are hash-partitioned into blocks, and a tile is a pair of blocks. Member pairs are
generated only inside the task that processes a tile; they are never materialised as rows.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)


def block_count(weight: Column, block_weight: int) -> Column:
    return ceil(weight / block_weight).cast("int")


def assign_block(member: Column | str, n_blocks: Column, seed: int = 0) -> Column:
    return pmod(xxhash64(member, lit(seed)), n_blocks).cast("int")


def make_tile_id(group: Column | str, block: Column, other_block: Column) -> Column:
    """Return a tile id that does not depend on the order of the two blocks."""
    return xxhash64(
        group, least(block, other_block), greatest(block, other_block)
    ).alias("tile")


def explode_blocks(n_blocks: Column) -> Column:
    """Generate one row per block index, from 0 to ``n_blocks - 1``."""
    return explode(sequence(lit(0), n_blocks - 1))
