"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child of the current node gets a score from a hash of the row key and the
child's name, scaled by its weight, and the highest score wins. Each child is thus selected in
proportion to its weight, and its score is independent of its siblings. When weights change, rows
only enter a subtree that gained weight or leave one that lost weight; none move between unchanged
siblings. This is the exponential variant of the straw bucket in Weil et al., "CRUSH" (2006).
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    col,
    element_at,
    expr,
    lit,
    ln,
    pmod,
    row_number,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from bedspan.llm.columns import drop_null_doc_ids, let, unique_column_name

MAX_SHARDS = 1 << 16

# Total buckets across all shards used to number slots. Bounds the size of the offsets table.
_N_SHUFFLE_BUCKETS = 1 << 16


class Shard(NamedTuple):
    """A shard's location in the tree and its relative share of the rows."""

    region: int
    rack: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """Shards identified by index in `shards`. Rack and region weights are sums of shard weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self):
        weights = [shard.weight for shard in self.shards]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )
        if len(weights) > MAX_SHARDS:
            raise ValueError(f"a tree has at most {MAX_SHARDS} shards")

    @classmethod
    def regular(
        cls, n_shards: int, shards_per_rack: int = 5, racks_per_region: int = 4
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, filling racks and regions in order."""
        return cls(
            tuple(
                Shard(*divmod(n // shards_per_rack, racks_per_region))
                for n in range(n_shards)
            )
        )

    def grown(self, shard: Shard | None = None) -> "ShardTree":
        """Return a copy with one more shard, placed in a new region by default.

        With a new region, rows move only to the new shard. Adding to an existing rack also raises
        the weight of that rack and region, and the rows they gain are spread over all their shards.
        """
        new_region = 1 + max(existing.region for existing in self.shards)
        return ShardTree((*self.shards, shard or Shard(new_region, 0)))

    def reweighted(self, shard_id: int, weight: float) -> "ShardTree":
        """Return a copy with one shard's weight updated. A weight of 0 drains the shard."""
        shards = list(self.shards)
        shards[shard_id] = shards[shard_id]._replace(weight=weight)
        return ShardTree(tuple(shards))

    def shard_of(self, key: Column) -> Column:
        """Return the shard id for a key. No other column affects the assignment."""
        regions = defaultdict(lambda: defaultdict(dict))
        for shard_id, shard in enumerate(self.shards):
            if shard.weight > 0:
                regions[shard.region][shard.rack][shard_id] = float(shard.weight)

        def descend(children: Column, seed: Column, n_levels: int) -> Column:
            def visit_child(child: Column) -> Column:
                return descend(
                    child["children"], xxhash64(seed, child["name"]), n_levels - 1
                )

            selected = _choose_weighted_child(children, seed)
            return let(selected, visit_child) if n_levels > 1 else selected["name"]

        return let(
            xxhash64(key), lambda seed: descend(expr(_children_sql(regions)), seed, 3)
        )


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Add or overwrite `shard`, derived from doc_id, and `slot`, the row's index in that shard.

    Slots are contiguous from 0, shuffled by a hash of doc_id. To avoid numbering a whole shard in
    one task, rows are numbered within small buckets and offset by the sizes of preceding buckets.
    Rows with a null doc_id are dropped. Duplicate doc_ids get the same shard and consecutive slots.
    Other columns pass through unchanged, and an empty input returns no rows.
    """
    key = col("doc_id").cast("long")
    bucket = unique_column_name(docs, "run")
    offset = unique_column_name(docs, "offset")
    sort_key = xxhash64(lit("slot"), key)
    buckets_per_shard = _N_SHUFFLE_BUCKETS // len(tree.shards)
    bucketed = drop_null_doc_ids(docs).withColumns(
        {"shard": tree.shard_of(key), bucket: pmod(sort_key, lit(buckets_per_shard))}
    )
    shard_window = Window.partitionBy("shard").orderBy(bucket)
    offsets = (
        bucketed.groupBy("shard", bucket)
        .count()
        .select(
            "shard",
            bucket,
            (F.sum("count").over(shard_window) - col("count")).alias(offset),
        )
    )
    row_index = (
        row_number().over(Window.partitionBy("shard", bucket).orderBy(sort_key, key))
        - 1
    )
    joined = bucketed.withColumn("slot", row_index).join(
        broadcast(offsets), ["shard", bucket]
    )
    return joined.withColumn("slot", col("slot") + col(offset)).drop(bucket, offset)


def write_shards(docs: DataFrame, tree: ShardTree, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard`, with each file sorted by `slot`."""
    sorted_docs = assign_shards(docs, tree).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _choose_weighted_child(children: Column, seed: Column) -> Column:
    """Return the child with the smallest exponential draw, using its weight as the rate."""

    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(child["name"], seed), 12) + 0.5
        ) / 2.0**52
        return ln(uniform) / child["weight"]

    def select_top_child(scores: Column) -> Column:
        return element_at(
            children, array_position(scores, array_max(scores)).cast("int")
        )

    return let(transform(children, score_child), select_top_child)


def _subtree_weight(node: dict | float) -> float:
    return (
        math.fsum(map(_subtree_weight, node.values()))
        if isinstance(node, dict)
        else node
    )


def _children_sql(node: dict) -> str:
    """Build a SQL array literal of (name, weight) structs, plus `children` for non-leaf nodes."""
    structs = []
    for name, child in node.items():
        children_field = (
            f", 'children', {_children_sql(child)}" if isinstance(child, dict) else ""
        )
        structs.append(
            f"named_struct('name', {name:d}, 'weight', {_subtree_weight(child)!r}D{children_field})"
        )
    return f"array({', '.join(structs)})"
