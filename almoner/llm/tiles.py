"""Compare the pairs in arbitrarily large buckets using bounded-size tiles, without materializing all pairs.

Each member has a ``bucket``, a ``node``, the equivalence ``class`` it is already known to belong to, ``n_shingles``,
a ``reach`` (the largest set size it can match) and a ``load`` (a weight based on the byte size of its text).

A pair can be skipped if both members are in the bucket's largest class, or if both can only match sets smaller than
their own. These two flags form the bitmask that is a member's *kind*. Each kind is split into its own blocks, and a
tile is a pair of blocks whose kinds have no bit in common.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, expr, greatest, least, struct

from almoner.functions.columns import named_columns
from almoner.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    get_offsets,
    offsets_to_parent_indices,
    slices_by_cost,
)
from almoner.llm.components import local_connected_components
from almoner.llm.prefix_filter import EARLIER_SHINGLES
from almoner.llm.sketches import SimilarityConfig
from almoner.operators.skew import salted_join

# Target number of texts per block. A long text counts once for every BYTES_PER_TEXT bytes.
TEXTS_PER_BLOCK = 256
BYTES_PER_TEXT = 8192
PAIRS_PER_STEP = 2**18
NUM_BLOCK_KINDS = 4


def assign_blocks(members: DataFrame) -> DataFrame:
    """Add a ``block`` id and the per-kind block counts (``blocks``) to the staged ``members``.

    Buckets with only one class are dropped. A bucket is flagged ``is_crowded`` if the texts outside its largest
    class exceed one block, since processing its tiles would then take superlinear work.
    """
    smaller_only_expr = "int(reach < n_shingles)"
    class_aggs = named_columns(
        texts="count(*)", load="sum(load)", short=f"sum(load * {smaller_only_expr})"
    )
    largest_class_expr = "max(struct(load, class, texts, short))"
    bucket_aggs = named_columns(
        main=largest_class_expr,
        texts="sum(texts)",
        load="sum(load)",
        short="sum(short)",
    )
    kind_loads = "array(load - short - main.load + main.short, short - main.short, main.load - main.short, main.short)"
    layout_cols = named_columns(
        main_class="main.class",
        is_crowded=f"texts - main.texts > {TEXTS_PER_BLOCK}",
        blocks=f"if(load <= {TEXTS_PER_BLOCK}, array(1L), transform({kind_loads}, own -> ceil(own / {TEXTS_PER_BLOCK})))",
    )
    buckets_df = (
        members.groupBy("bucket", "class")
        .agg(*class_aggs)
        .groupBy("bucket")
        .agg(*bucket_aggs)
    )
    return (
        salted_join(
            members,
            buckets_df.filter("texts > main.texts").select("bucket", *layout_cols),
            ["bucket"],
            ["node"],
        )
        .withColumn(
            "kind",
            expr(f"({smaller_only_expr} + 2 * int(class = main_class)) % size(blocks)"),
        )
        .withColumn(
            "block",
            expr(
                f"kind + {NUM_BLOCK_KINDS} * pmod(xxhash64(bucket, node), blocks[kind])"
            ),
        )
        .select(*members.columns, "block", "blocks", "is_crowded")
    )


def find_candidate_groups(
    blocked: DataFrame, signatures_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each tile's groups of ``nodes`` connected by cross-class pairs that pass the sketch and parity filters."""
    member_struct = struct(
        "node",
        "class",
        "n_shingles",
        "reach",
        "earlier",
        "block",
        "partner",
        "sketch",
        "parity",
    )
    return (
        _copies(blocked.join(signatures_df.select("node", "sketch", "parity"), "node"))
        .groupBy("bucket", least("block", "partner"), greatest("block", "partner"))
        .agg(collect_list(member_struct).alias("members"))
        .select("members")
        .mapInArrow(partial(_connect_tile_members, similarity), "nodes array<bigint>")
    )


def _copies(blocked: DataFrame) -> DataFrame:
    """Replicate each member once per ``partner`` block that its own block must be compared with."""
    block_ids_expr = (
        f"sequence(bigint(kind), {NUM_BLOCK_KINDS} * count - 1, {NUM_BLOCK_KINDS}L)"
    )
    should_compare = f"count > 0 AND (kind & block % {NUM_BLOCK_KINDS}) = 0"
    partners_expr = f"flatten(transform(blocks, (count, kind) -> if({should_compare}, {block_ids_expr}, array())))"
    return blocked.withColumn("partner", explode(expr(partners_expr)))


def _connect_tile_members(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_sizes = np.diff(get_offsets(batch["members"]))
        for tile_slice in slices_by_cost(tile_sizes**2 // 2, PAIRS_PER_STEP):
            members = batch["members"][tile_slice].flatten()
            left, right = _generate_candidate_pairs(
                members, lengths_to_offsets(tile_sizes[tile_slice])
            )
            is_candidate = similarity.may_be_alike(members, left, right)
            group_ids = local_connected_components(
                len(members), left[is_candidate], right[is_candidate]
            )
            group_sizes = np.bincount(group_ids)
            grouped_idx = np.flatnonzero(group_sizes[group_ids] > 1)
            nodes = members.field("node").take(
                grouped_idx[np.argsort(group_ids[grouped_idx])]
            )
            yield pa.record_batch(
                {
                    "nodes": to_list_array(
                        nodes, lengths_to_offsets(group_sizes[group_sizes > 1])
                    )
                }
            )


def _generate_candidate_pairs(
    members: pa.StructArray, tile_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the member pairs to compare in each tile.

    A pair must belong to the tile, span two classes, be within each other's ``reach`` and share no ``earlier``
    shingle, under which it would already have been compared.
    """
    pair_counts = (
        tile_offsets[1:][offsets_to_parent_indices(tile_offsets)]
        - np.arange(len(members))
        - 1
    )
    pair_offsets = lengths_to_offsets(pair_counts)
    left = offsets_to_parent_indices(pair_offsets)
    right = np.arange(len(left)) - pair_offsets[left] + left + 1
    field_names = ("node", "class", "block", "partner", "n_shingles", "reach")
    node, class_id, block, partner, size, reach = (
        members.field(name).to_numpy() for name in field_names
    )
    mask = (class_id[left] != class_id[right]) & (block[left] == partner[right])
    left, right = left[mask], right[mask]

    mask = (size[left] <= reach[right]) & (size[right] <= reach[left])
    has_shingle = (
        np.arange(EARLIER_SHINGLES)
        < np.diff(get_offsets(members.field("earlier")))[:, None]
    )
    if has_shingle.any():
        # Pad empty slots with the member's own node id, which is unique, so padding never matches.
        earlier = np.repeat(node[:, None], EARLIER_SHINGLES, axis=1)
        earlier[has_shingle] = members.field("earlier").flatten().to_numpy()
        mask &= ~(earlier[left, :, None] == earlier[right, None, :]).any(axis=(1, 2))
    return left[mask], right[mask]
