"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

The algorithm is BayesLSH-Lite (Satuluri and Parthasarathy, 2012):

1. Texts with identical shingle sets are merged into one node, so exact duplicates add no further cost.
2. Nodes whose MinHash signatures match in a band share a bucket. Large buckets are split into
   blocks, and each pair of blocks forms a tile, which bounds the work and memory per task.
3. Within each tile, signatures are compared incrementally, and a pair is pruned once its posterior
   probability of reaching the threshold is negligible. Each pair is assigned to its first matching band.
4. Texts are fetched only for nodes that still have a candidate, and their pairs are verified exactly.

Pairs are never shuffled: each tile emits a link count and one connecting edge per node.
Counting the links in a group of near-duplicates is quadratic in its size, distributed across tiles.
When only the classes are needed, pairs already known to be connected are skipped.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
)

from wardlight.functions.arrow import register_modules_by_value
from wardlight.llm.arrays import (
    from_binary_array,
    offsets,
    chunk_slices,
    ranges,
    split_batches,
    to_binary_array,
)
from wardlight.llm.components import connected_components, local_component_roots
from wardlight.llm.documents import join_documents, select_keyed_texts
from wardlight.llm.joins import lookup, sparse_lookup
from wardlight.llm.minhash import (
    SIGNATURE_TYPE,
    SimilarityConfig,
    exact_jaccard,
    prune_candidate_pairs,
)
from wardlight.llm.scratch import Materialiser, scratch_tables
from wardlight.session import materialise

register_modules_by_value(__name__)

# Target number of nodes per block. Blocks get fewer nodes if they would exceed BLOCK_SHINGLES shingles.
BLOCK_NODES = 512
BLOCK_SHINGLES = 1_000_000

# A tile pairs blocks `low` and `high` of a bucket, which may be the same block.
_TILE_KEYS = ["bucket", "band", "low", "high"]
_MEMBER_COLUMNS = [*_TILE_KEYS, "block", "node", "row_key", "n_copies", "signature"]
_BLOCK_ID_EXPR = "pmod(xxhash64(node), n_blocks)"
_PAIR_BATCH_SIZE = 2**15


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Link similar documents and return one row per input row.

    A class is a connected component of linked rows. Its ``class_id`` is its minimum ``doc_id``, and is null
    only if all its ids are null. ``n_links`` counts the other rows similar to a row, and ``n_copies`` counts
    the rows with an identical shingle set, including the row itself. ``is_first`` flags the class's minimum
    ``row_key``, and therefore also any duplicates of that row. Empty and null texts are duplicates of each other.

    If ``count_links`` is false, ``n_links`` is omitted. The classes are unchanged, and a large, densely
    linked group of near-duplicates is processed in linear time.
    """
    with scratch_tables(documents.sparkSession, "jaccard-join") as store:
        texts = select_keyed_texts(documents)
        schema = "doc_id bigint, row_key string, content binary, n_shingles bigint, signature binary"
        sketches = store(
            texts.mapInArrow(partial(_compute_sketches, similarity), schema)
        )
        merged = sketches.groupBy("content").agg(
            *(
                F.min(name).alias(name)
                for name in ("doc_id", "row_key", "n_shingles", "signature")
            ),
            count("*").alias("n_copies"),
        )
        nodes = store(merged.withColumn("node", monotonically_increasing_id()))

        find_links = partial(
            _find_verified_links,
            nodes=nodes,
            texts=texts,
            similarity=similarity,
            store=store,
        )
        memberships = store(_bucket_memberships(nodes, similarity, store))
        if count_links:
            links = find_links(
                _assign_tiles(memberships, block=_BLOCK_ID_EXPR, n_partners="n_blocks")
            )
            roots = connected_components(links.select("node", "root"), store)
        else:
            links, roots = _build_components(memberships, find_links, store)

        duplicates = store(_summarise_duplicates(nodes, links, roots, store))
        annotated = lookup(
            sketches.select("doc_id", "row_key", "content"),
            duplicates,
            "content",
            "left",
        )
        return materialise(
            annotated.selectExpr(
                "doc_id",
                "row_key",
                "coalesce(class_id, doc_id) AS class_id",
                *(
                    ["coalesce(n_near + n_copies - 1, 0) AS n_links"]
                    if count_links
                    else []
                ),
                "coalesce(n_copies, 1) AS n_copies",
                "coalesce(first_key = row_key, true) AS is_first",
            )
        )


def deduplicate_by_class(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep the first row of each ``jaccard_join`` class, unmodified and exactly once even if it is duplicated."""
    duplicate_counts = (
        classes.filter("NOT is_first OR n_copies > 1")
        .groupBy("row_key", "is_first")
        .count()
    )
    excluded_keys = materialise(duplicate_counts.filter("NOT is_first OR count > 1"))
    deduplicated = join_documents(
        documents, excluded_keys.select("row_key"), "left_anti"
    )
    repeated_keys = excluded_keys.filter("is_first").select("row_key")
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            join_documents(documents, repeated_keys, "left_semi").dropDuplicates(
                ["row_key"]
            )
        )
    return deduplicated.select("document.*")


def _n_blocks(n_nodes: Column, n_shingles: Column) -> Column:
    return ceil(greatest(n_nodes / BLOCK_NODES, n_shingles / BLOCK_SHINGLES)).cast(
        "int"
    )


def _bucket_memberships(
    nodes: DataFrame, similarity: SimilarityConfig, store: Materialiser
) -> DataFrame:
    """Return the nodes of each LSH bucket with its ``n_blocks``. Singleton buckets, the majority, are dropped."""
    width = similarity.band_values * SIGNATURE_TYPE.itemsize
    keys = (
        f"xxhash64({band}, substring(signature, {1 + band * width}, {width}))"
        for band in range(similarity.bands)
    )
    bands = nodes.selectExpr(
        "node", "n_shingles", f"posexplode(array({', '.join(keys)})) AS (band, bucket)"
    )
    n_nodes = count("*")
    buckets = bands.groupBy("bucket").agg(
        n_nodes.alias("n"), _n_blocks(n_nodes, F.sum("n_shingles")).alias("n_blocks")
    )
    return sparse_lookup(bands, store(buckets.filter("n > 1").drop("n")), "bucket")


def _assign_tiles(
    memberships: DataFrame, block: str, n_partners: str | None = None
) -> DataFrame:
    """Assign each node to the tiles pairing its ``block`` with the first ``n_partners`` blocks (default: itself)."""
    with_block = memberships.selectExpr("*", f"int({block}) AS block")
    partners_expr = (
        f"IF({n_partners} > 0, sequence(0, {n_partners} - 1), NULL)"
        if n_partners
        else "array(block)"
    )
    paired = with_block.withColumn("partner", explode(expr(partners_expr)))
    return paired.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )


def _find_verified_links(
    tiled: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Materialiser,
) -> DataFrame:
    """Prune and verify each tile's pairs. Return linked nodes with a ``root`` and near-duplicate count ``n_near``."""

    def partition_by_tile(members: DataFrame) -> DataFrame:
        return members.repartition(*_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS, "block", "node"
        )

    find_pairs = partial(_find_candidate_pairs, similarity, similarity.looks())
    members = partition_by_tile(
        tiled.select(*_TILE_KEYS, "block", "node")
        .join(nodes, "node")
        .select(_MEMBER_COLUMNS)
    )
    candidates = store(
        members.mapInArrow(partial(_filter_candidates, find_pairs), members.schema)
    )
    candidate_texts = sparse_lookup(
        texts, store(candidates.select("row_key").distinct()), "row_key", "left_semi"
    )
    with_texts = candidates.join(
        candidate_texts.select("row_key", "text").dropDuplicates(["row_key"]), "row_key"
    )
    schema = "node bigint, root bigint, n_near bigint"
    return store(
        partition_by_tile(with_texts).mapInArrow(
            partial(_verify_candidates, similarity, find_pairs), schema
        )
    )


def _build_components(
    memberships: DataFrame, find_links: Callable, store: Materialiser
) -> tuple[DataFrame, DataFrame]:
    """Verify enough pairs to determine the connected components, and return the links and the components.

    The first pass verifies pairs within each block, which already merges most of a large bucket into one
    component. More links within that component would be redundant, so the second pass only compares the
    bucket's remaining nodes against the whole bucket.
    """
    links = find_links(_assign_tiles(memberships, _BLOCK_ID_EXPR))
    roots = connected_components(links.select("node", "root"), store)
    in_large_buckets = memberships.filter("n_blocks > 1")
    if in_large_buckets.isEmpty():
        return links, roots

    with_roots = store(
        in_large_buckets.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    components = with_roots.groupBy("bucket", "root").agg(
        count("*").alias("n"), F.sum("n_shingles").alias("n_shingles")
    )
    largest = F.max(struct("n", "n_shingles", "root"))
    n_other_blocks = _n_blocks(
        F.sum("n") - largest["n"], F.sum("n_shingles") - largest["n_shingles"]
    )
    buckets = components.groupBy("bucket").agg(
        largest["root"].alias("main_root"), n_other_blocks.alias("n_other_blocks")
    )
    remaining_tiles = _assign_tiles(
        lookup(with_roots, store(buckets), "bucket"),
        block=f"IF(root = main_root, n_other_blocks + {_BLOCK_ID_EXPR}, pmod(xxhash64(node), n_other_blocks))",
        n_partners="IF(root = main_root, n_other_blocks, n_other_blocks + n_blocks)",
    )
    extra_links = find_links(remaining_tiles)
    return links.union(extra_links), connected_components(
        roots.union(extra_links.select("node", "root")), store
    )


def _summarise_duplicates(
    nodes: DataFrame, links: DataFrame, roots: DataFrame, store: Materialiser
) -> DataFrame:
    """Return the class and link counts for each ``content`` hash that has exact or near-duplicates."""
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("n_near").alias("n_near"))
        .join(roots, "node", "left")
    )
    duplicates = store(
        nodes.join(link_counts, "node", "left")
        .filter("n_copies > 1 OR n_near > 0")
        .selectExpr(
            "content",
            "doc_id",
            "row_key",
            "n_copies",
            "coalesce(n_near, 0) AS n_near",
            "coalesce(root, node) AS root",
        )
    )
    class_keys = duplicates.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.min("row_key").alias("first_key")
    )
    return lookup(duplicates, class_keys, "root", table_rows=duplicates.count()).drop(
        "root", "doc_id", "row_key"
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        sets = similarity.shingle_sets(batch["text"].to_pylist())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "content": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "n_shingles": [len(shingles) for shingles in sets],
                "signature": to_binary_array(
                    similarity.signatures(sets),
                    offsets([similarity.n_values] * len(sets)),
                ),
            }
        )


def _filter_candidates(
    find_pairs: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members, borders in _rebatch_by_tile(batches):
        yield members.take(np.union1d(*find_pairs(members, borders)))


def _verify_candidates(
    similarity: SimilarityConfig,
    find_pairs: Callable,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for members, borders in _rebatch_by_tile(batches):
        # Recomputing the candidate pairs is cheaper than shuffling them.
        left, right = find_pairs(members, borders)
        nodes, first_rows, node_indices = np.unique(
            members["node"].to_numpy(), return_index=True, return_inverse=True
        )
        chunks = split_batches([members.select(["text"]).take(first_rows)], "text")
        sets = [
            shingles
            for chunk in chunks
            for shingles in similarity.shingle_sets(chunk["text"].to_pylist())
        ]

        is_link = np.zeros(len(left), bool)
        pair_offsets = np.searchsorted(left, borders)
        for start, stop, pairs in zip(
            borders, borders[1:], map(slice, pair_offsets, pair_offsets[1:])
        ):
            tile_sets = [sets[node_idx] for node_idx in node_indices[start:stop]]
            is_link[pairs] = (
                exact_jaccard(tile_sets, left[pairs] - start, right[pairs] - start)
                >= similarity.threshold
            )

        left = node_indices[left[is_link]]
        right = node_indices[right[is_link]]
        n_copies = members["n_copies"].to_numpy()[first_rows]
        n_near = np.bincount(left, n_copies[right], len(nodes)) + np.bincount(
            right, n_copies[left], len(nodes)
        )
        roots = nodes[local_component_roots(len(nodes), left, right)]
        yield pa.record_batch(
            {"node": nodes, "root": roots, "n_near": n_near.astype(np.int64)}
        ).filter(n_near > 0)


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup sorted members into batches of whole tiles with a bounded pair count, yielded with their tile offsets."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk in chunk_slices(
            np.full(len(batch), batch.nbytes // len(batch)), 2**23
        ):
            members = pa.concat_batches([*carryover, batch[chunk]])
            is_new_tile = np.any(
                [np.diff(members[name].to_numpy()) != 0 for name in _TILE_KEYS], axis=0
            )
            tile_starts = np.flatnonzero(np.concatenate([[True], is_new_tile]))
            for tiles in chunk_slices(np.diff(tile_starts) ** 2, 2**21):
                borders = tile_starts[tiles.start : tiles.stop + 1]
                yield members[borders[0] : borders[-1]], borders - borders[0]
            carryover = [members[tile_starts[-1] :]]
    for members in carryover:
        yield members, np.array([0, len(members)])


def _find_candidate_pairs(
    similarity: SimilarityConfig,
    looks: list[tuple[int, int]],
    members: pa.RecordBatch,
    borders: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that are assigned to their tile and pass pruning, ordered by left index."""
    band, low, high, block = (
        members[name].to_numpy() for name in ("band", "low", "high", "block")
    )
    signatures = from_binary_array(members["signature"], SIGNATURE_TYPE).reshape(
        len(members), -1
    )
    banded = signatures.reshape(len(members), similarity.bands, -1).astype(np.uint64)
    band_keys = banded @ np.cumprod(
        np.full(similarity.band_values, 0x9E3779B97F4A7C15, np.uint64)
    )

    # In a single-block tile, pair each row with the later rows. In a two-block tile, cross join the blocks.
    rows = np.arange(len(members))
    tile_sizes = np.diff(borders)
    tile_ends = np.repeat(borders[1:], tile_sizes)
    high_block_starts = np.repeat(
        borders[:-1] + np.add.reduceat(block < high, borders[:-1]), tile_sizes
    )
    partner_starts = np.where(
        low == high, rows + 1, np.where(block == low, high_block_starts, tile_ends)
    )
    n_partners = tile_ends - partner_starts

    bitmasks = _earlier_band_bitmasks(band_keys, band, borders)
    candidate_pairs = []
    for chunk in chunk_slices(n_partners, _PAIR_BATCH_SIZE):
        left = np.repeat(rows[chunk], n_partners[chunk])
        right = ranges(partner_starts[chunk], n_partners[chunk])
        needs_comparison = bitmasks[left] & bitmasks[right] == 0
        left = left[needs_comparison]
        right = right[needs_comparison]
        band_matches = band_keys[left] == band_keys[right]
        is_first_match = band_matches.any(axis=1) & (
            band_matches.argmax(axis=1) == band[left]
        )
        candidate_pairs.append(
            prune_candidate_pairs(
                signatures, left[is_first_match], right[is_first_match], looks
            )
        )
    return tuple(np.concatenate(side) for side in zip(*candidate_pairs))


def _earlier_band_bitmasks(
    band_keys: np.ndarray, band: np.ndarray, borders: np.ndarray
) -> np.ndarray:
    """Return a 64-bit mask per row, flagging the earlier bands in which it matches its tile's first or last row.

    Two rows that share a set bit have already collided in that band. Near-duplicates collide in most bands,
    so the masks let those pairs be skipped without comparing their band keys.
    """
    is_earlier = np.arange(band_keys.shape[1]) < band[:, None]
    boundary_rows = (
        np.repeat(rows, np.diff(borders)) for rows in (borders[:-1], borders[1:] - 1)
    )
    flags = np.hstack(
        [
            (is_earlier & (band_keys == band_keys[rows]))[:, :32]
            for rows in boundary_rows
        ]
    )
    return flags @ (np.uint64(1) << np.arange(flags.shape[1], dtype=np.uint64))
