"""SimHash near-duplicate detection, using a segment-popcount embedding for the similarity join.

Each fingerprint is split into segments, and each segment's popcount is one coordinate of a point. Flipping a bit moves
the point by one unit, so the Manhattan distance of two points never exceeds the Hamming distance of their fingerprints.

Popcounts cluster around their mean, so a single grid with cells as wide as the search radius would put nearly all
points in a few cells. Instead, the axes are assigned round-robin to groups. Points within distance r differ in at most
r groups, so they share a cell in at least one of the unit grids that omit r groups. Within a cell, pairs are filtered
by Manhattan distance first and then by Hamming distance. There are no false negatives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyworks.llm.batches import (
    as_bytes,
    to_list_array,
    sizes_to_offsets,
    run_positions,
    split_on_whitespace,
    make_text_udf,
)
from tallyworks.llm.components import connected_components
from tallyworks.llm.corpus import DOCUMENT_KEY, document_key, join_results, workspace
from tallyworks.operators.joins import join_many_to_one
from tallyworks.operators.ranking import first_per_key
from tallyworks.session import stage_as_parquet

_BITS = 64
_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash matching criteria and search tuning parameters. Only the first two fields affect the result.

    Raising ``axis_groups`` gives more grids with finer cells, which helps on larger corpora: at distance 4, unrelated
    fingerprints collide in a given grid with probability 2^-22 for 8 groups (70 grids) and 2^-27 for 10 (210 grids).
    Cells with more than ``shard_size`` points are split into shards, and each pair of shards is compared independently.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segment_bits: int = 2
    axis_groups: int = 8
    shard_size: int = 512

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.shard_size < 1
            or self.segment_bits not in (2, 4, 8)
        ):
            raise ValueError(
                "Shingles and shards cannot be empty, and a segment has 2, 4 or 8 bits"
            )
        if not 0 <= self.max_distance < self.axis_groups <= _BITS // self.segment_bits:
            raise ValueError(
                "There must be more axis groups than differing bits, and no more than there are segments"
            )


def near_duplicate_groups(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in more than half of
    the XXH64 hashes of the text's shingles, so a tie gives 0. A text shorter than a shingle counts as one shingle.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are not truncated, and
    duplicate rows are preserved. A row with a null id is assigned to a component but never supplies its id, so a
    component of only such rows has a null id. Empty input gives an empty result, and other columns are ignored.
    """
    return _assign_components(docs_df, config).select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group: the one with the smallest id, with all its columns.

    If different texts share that id, the one with the smallest hash is kept.
    """
    is_representative = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (
        F.col("text_hash") == F.col("keeper.text_hash")
    )
    representatives_df = (
        _assign_components(docs_df, config)
        .filter(is_representative)
        .select(*DOCUMENT_KEY, F.lit(True).alias("stays"))
        .distinct()
    )
    retained_df = join_results(docs_df, representatives_df).filter("stays")
    return first_per_key(retained_df, DOCUMENT_KEY, ["stays"]).select("document.*")


def find_fingerprint_edges(
    fingerprints_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that give the same components as all matching pairs would.

    Each task emits only a spanning forest of its matches, so a large cluster is never expanded into all of its pairs.
    """
    points_df = fingerprints_df.select(
        "fingerprint",
        _embed_fingerprint(F.col("fingerprint"), config.segment_bits).alias("point"),
    )
    grid_points_df = points_df.withColumn("grid", F.explode(F.lit(_grid_masks(config))))
    cell = F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid")))
    cell_members_df = grid_points_df.select("fingerprint", "point", cell.alias("cell"))
    shard_counts_df = cell_members_df.groupBy("cell").agg(
        F.ceil(F.count("*") / config.shard_size).alias("shards")
    )
    skewed_cells_df = stage_as_parquet(
        shard_counts_df.filter(F.col("shards") > 1), "crowded-cells"
    )

    num_shards = F.coalesce("shards", F.lit(1))
    shard = F.pmod(F.xxhash64("fingerprint"), num_shards)
    other_shard = F.col("other_shard")
    return (
        join_many_to_one(cell_members_df, skewed_cells_df, ["cell"], "left")
        .withColumn("other_shard", F.explode(F.sequence(F.lit(0), num_shards - 1)))
        .select(
            F.xxhash64(
                "cell", F.least(shard, other_shard), F.greatest(shard, other_shard)
            ).alias("tile"),
            "point",
            "fingerprint",
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_find_tile_edges, config.max_distance), "one long, other long"
        )
    )


def _assign_components(docs_df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's key and fingerprint, plus ``keeper``: the key of the first document in its component."""
    fingerprint_udf = make_text_udf(
        partial(_compute_fingerprints, config.shingle_words), "long"
    )
    fingerprints_df = stage_as_parquet(
        docs_df.select(*document_key(), fingerprint_udf("text").alias("fingerprint")),
        "fingerprints",
    )
    with workspace(docs_df.sparkSession) as stage:
        min_doc_key = F.min(
            F.struct(F.col("doc_id").isNull().alias("is_unnamed"), *DOCUMENT_KEY)
        )
        distinct_df = stage(
            fingerprints_df.groupBy("fingerprint").agg(min_doc_key.alias("first")),
            "distinct-fingerprints",
        )
        roots_df = connected_components(
            find_fingerprint_edges(distinct_df, config)
        ).withColumnRenamed("node", "fingerprint")
        components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        components_df = stage(components_df, "rooted-fingerprints")
        representatives_df = components_df.groupBy("root").agg(
            F.min("first").alias("keeper")
        )
        groups_df = stage_as_parquet(
            join_many_to_one(components_df, representatives_df, ["root"]).select(
                "fingerprint", "keeper"
            ),
            "groups",
        )
    return join_many_to_one(fingerprints_df, groups_df, ["fingerprint"])


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, word_text_indices = split_on_whitespace(pc.ascii_lower(texts))
    (joined_words,) = as_bytes(
        pc.binary_join(
            to_list_array(words, np.array([len(words)])), pa.scalar(" ", words.type)
        )
    )
    word_starts = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    word_counts = np.bincount(word_text_indices, minlength=len(texts))
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = word_counts - shingle_widths + (word_counts > 0)

    text_indices, positions = run_positions(shingle_counts)
    first_words = sizes_to_offsets(word_counts)[text_indices] + positions
    spans = zip(
        word_starts[first_words].tolist(),
        (word_starts[first_words + shingle_widths[text_indices]] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(joined_words[start:end], _SEED) for start, end in spans], "<u8"
    )

    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS)
    bit_counts = np.array(
        [
            text_bits.sum(axis=0, dtype=np.uint32)
            for text_bits in np.split(bits, np.cumsum(shingle_counts)[:-1])
        ]
    )
    return pa.array(np.packbits(bit_counts > shingle_counts[:, None] // 2).view("<i8"))


def _embed_fingerprint(fingerprint: Column, segment_bits: int) -> Column:
    """Embed a fingerprint as a point by replacing each segment with its popcount in unary.

    With this encoding, the Manhattan distance of two points equals the Hamming distance of their bits.
    """
    coordinates = []
    for offset in range(0, _BITS, segment_bits):
        popcount = F.bit_count(
            F.shiftrightunsigned(fingerprint, offset).bitwiseAND(
                (1 << segment_bits) - 1
            )
        )
        coordinates.append(
            F.shiftleft(
                F.call_function("shiftleft", F.lit(1).cast("long"), popcount) - 1,
                offset,
            )
        )
    return reduce(lambda point, coordinate: point.bitwiseOR(coordinate), coordinates)


def _grid_masks(config: SimHashConfig) -> np.ndarray:
    """Return one bitmask per grid, selecting the bits of a point that identify its cell."""
    bit_groups = np.arange(_BITS) // config.segment_bits % config.axis_groups
    omitted_groups = combinations(range(config.axis_groups), config.max_distance)
    return np.packbits(
        [~np.isin(bit_groups, groups) for groups in omitted_groups], bitorder="little"
    ).view("<i8")


def _find_tile_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare rows pairwise within each tile. A batch's last tile is carried over, as it may continue in the next."""
    carryover = np.empty((3, 0), np.uint64)
    for batch in batches:
        rows = np.hstack(
            [carryover, [column.to_numpy().view(np.uint64) for column in batch.columns]]
        )
        tiles, points, fingerprints = rows
        carryover = rows[:, tiles == tiles[-1]]
        unique_fingerprints, nodes = np.unique(
            fingerprints.view(np.int64), return_inverse=True
        )
        roots = np.arange(len(unique_fingerprints))
        left_indices = np.arange(len(tiles))
        remaining_in_tile = (
            np.searchsorted(tiles.view(np.int64), tiles.view(np.int64), "right")
            - 1
            - left_indices
        )
        for offset in range(1, remaining_in_tile.max() + 1):
            left_indices = left_indices[remaining_in_tile[left_indices] >= offset]
            candidates = left_indices[
                np.bitwise_count(points[left_indices] ^ points[left_indices + offset])
                <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            roots = _union_pairs(roots, nodes[matches], nodes[matches + offset])
        non_roots = np.flatnonzero(roots != np.arange(len(unique_fingerprints)))
        yield pa.record_batch(
            {
                "one": unique_fingerprints[non_roots],
                "other": unique_fingerprints[roots[non_roots]],
            }
        )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given node pairs with a vectorized union-find and return the root of every node."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
