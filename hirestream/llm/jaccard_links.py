"""Verify Jaccard join candidates against their full n-gram sets, without materialising pairs.

Buckets with the same leader form a group, so a text is shuffled once per leader rather than per band.
Two exact optimisations keep the cost linear for the common kinds of large group:

* Variants of one text: those close to the group's centre form a *core*. Jaccard distance obeys the
  triangle inequality, so they are all linked to each other and only need to be counted.
* Different texts that share a template: an *isolated* node (``loner``) has too many unique n-grams
  to be linked to any other member, and is pruned from the group.

The remaining nodes are split into blocks. Each pair of blocks is a bounded-size tile handled by one task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from hirestream.llm.corpus import save_step
from hirestream.llm.hashing import (
    Runs,
    sizes_to_offsets,
    to_code_points,
    chunk_texts,
    sanitize_text,
    word_hashes,
)
from hirestream.operators.joins import with_exists_flag, lookup_join

# Target block size in nodes or n-grams, whichever is reached first.
_BLOCK_NODES = 512
_BLOCK_NGRAMS = 500_000
_MATRIX_CELLS = 2**22


def word_ngrams(texts: list[str], n: int) -> Runs:
    """Hash the n-grams of each text's lower-cased words. A text of one to n words yields a single n-gram."""
    words = word_hashes(to_code_points([text.lower() for text in texts]))
    pad_counts = np.where(words.sizes() > 0, np.maximum(n - words.sizes(), 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_counts), 0)
    return Runs(padded, sizes_to_offsets(words.sizes() + pad_counts)).ngrams(n)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    ]


def _ngram_sets(texts: pa.Array | pa.ChunkedArray, n: int) -> Iterator[np.ndarray]:
    for chunk in chunk_texts(texts):
        ngrams = word_ngrams(chunk, n)
        yield from map(_distinct, np.split(ngrams.values, ngrams.bounds[1:-1]))


def _explode_groups(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("leader", explode(array_distinct("leaders")))


def _block_count(count: Column, size: Column) -> Column:
    """Return the number of blocks needed for ``count`` nodes with ``size`` n-grams in total."""
    return least(
        ceil(greatest(count / _BLOCK_NODES, size / _BLOCK_NGRAMS)), count
    ).cast("int")


def _large_groups(candidates: DataFrame) -> DataFrame:
    """Find multi-block groups, each with a representative ``centre``: the node with the largest total bucket size."""
    centre = F.max(struct("company", "node"))["node"].alias("centre")
    groups = _explode_groups(candidates).groupBy("leader")
    groups = groups.agg(
        F.count("*").alias("count"), F.sum("size").alias("size"), centre
    )
    return groups.where(_block_count(col("count"), col("size")) > 1).drop("size")


def _large_group_members(candidates: DataFrame, large: DataFrame) -> DataFrame:
    """Return one row per member of the ``large`` groups, with the ``centre`` of its largest group."""
    members = lookup_join(
        _explode_groups(candidates.select("node", "leaders")), large, "leader", "inner"
    )
    node_centres = members.groupBy("node").agg(
        F.max(struct("count", "centre"))["centre"].alias("centre")
    )
    return candidates.select("node", "text").join(node_centres, "node")


def _assign_cores(members: DataFrame, n: int, closeness: float) -> DataFrame:
    """Return nodes whose similarity to their centre is at least ``closeness``, with that centre as their ``core``."""

    def compute_similarity(texts: pa.Array, centre_texts: pa.Array) -> pa.Array:
        similarities = []
        for text_ngrams, centre_ngrams in zip(
            _ngram_sets(texts, n), _ngram_sets(centre_texts, n), strict=True
        ):
            intersection_size = len(
                np.intersect1d(text_ngrams, centre_ngrams, assume_unique=True)
            )
            similarities.append(
                intersection_size
                / (len(text_ngrams) + len(centre_ngrams) - intersection_size)
            )
        return pa.array(similarities, pa.float64())

    centres = members.select("node", "text").toDF("centre", "centre_text")
    centres = save_step(centres.join(members.select("centre").distinct(), "centre"))
    is_close = (
        arrow_udf(compute_similarity, "double")(
            sanitize_text("text"), sanitize_text("centre_text")
        )
        >= closeness
    )
    return (
        lookup_join(members, centres, "centre", "inner")
        .where(is_close)
        .select("node", col("centre").alias("core"))
    )


def _find_isolated_nodes(members: DataFrame, n: int, threshold: float) -> DataFrame:
    """Find nodes that share less than ``threshold`` of their n-grams with all other members combined."""

    def compute_ngram_lists(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text_ngrams.view(np.int64) for text_ngrams in _ngram_sets(texts, n)],
            pa.list_(pa.int64()),
        )

    ngrams = arrow_udf(compute_ngram_lists, "array<long>").asNondeterministic()(
        sanitize_text("text")
    )
    node_ngrams = members.select("node", ngrams.alias("grams")).withColumn(
        "size", F.size("grams")
    )
    ngram_counts = node_ngrams.select(
        "node", "size", explode("grams").alias("gram")
    ).groupBy("gram")
    ngram_counts = ngram_counts.agg(
        F.count("*").alias("uses"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unshared_counts = ngram_counts.where("uses = 1").groupBy("node", "size").count()
    shared_fraction = (col("size") - col("count")) / col("size")
    return unshared_counts.where(shared_fraction < threshold).select(
        "node", lit(True).alias("loner")
    )


def _links_within_cores(candidates: DataFrame) -> DataFrame:
    members = candidates.select("node", "core", "copies")
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("total"), F.count("*").alias("count")
    )
    linked_nodes = lookup_join(
        members, save_step(cores.where("count > 1")), "core", "inner"
    )
    return linked_nodes.select(
        "node", col("core").alias("root"), (col("total") - col("copies")).alias("links")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each group member to every tile (``leader``, ``low``, ``high``) that includes its block.

    A large group's largest core gets dedicated blocks, which are paired only with blocks outside that core.
    """
    cores = members.groupBy("leader", "core").agg(
        F.count("*").alias("count"), F.sum("size").alias("size")
    )
    count = F.sum("count")
    size = F.sum("size")
    largest_core = F.max(struct("count", "size", "core"))
    layouts = cores.groupBy("leader").agg(
        (_block_count(count, size) > 1).alias("is_large"),
        largest_core["core"].alias("main_core"),
        _block_count(largest_core["count"], largest_core["size"]).alias("inner"),
        _block_count(count - largest_core["count"], size - largest_core["size"]).alias(
            "outer"
        ),
    )
    inner_blocks = col("inner")
    outer_blocks = col("outer")
    node_hash = xxhash64("node")
    in_main_core = col("core") == col("main_core")
    paired_blocks = array_repeat(
        lit(0), when(in_main_core, outer_blocks).otherwise(outer_blocks + inner_blocks)
    )
    return (
        lookup_join(members, save_step(layouts.where("is_large")), "leader")
        .fillna({"inner": 0, "outer": 1})
        .withColumn(
            "block",
            when(in_main_core, outer_blocks + pmod(node_hash, inner_blocks)).otherwise(
                pmod(node_hash, outer_blocks)
            ),
        )
        .withColumn("other", explode(transform(paired_blocks, lambda _, block: block)))
        .withColumns(
            {
                "low": least("block", "other"),
                "high": greatest("block", "other"),
                "text": sanitize_text("text"),
            }
        )
        .select(
            "leader",
            "low",
            "high",
            "block",
            "node",
            "core",
            "copies",
            "leaders",
            "text",
        )
    )


def _jaccard_similarities(
    ngram_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities of the ``left`` and ``right`` sets using binary matrix products."""
    sizes = np.array([len(text_ngrams) for text_ngrams in ngram_sets])
    _, ngram_ids, counts = np.unique(
        np.concatenate(ngram_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[ngram_ids] > 1
    row_indices = np.repeat(np.arange(len(ngram_sets)), sizes)[is_shared]
    col_indices = (np.cumsum(counts > 1) - 1)[ngram_ids[is_shared]]

    n_columns = col_indices.max(initial=0) + 1
    chunk_width = min(n_columns, math.ceil(_MATRIX_CELLS / len(ngram_sets)))
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, n_columns, chunk_width):
        in_chunk = (col_indices >= start) & (col_indices < start + chunk_width)
        matrix = np.zeros((len(ngram_sets), chunk_width), np.float32)
        matrix[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        intersection_sizes += matrix[left] @ matrix[right].T
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)


def _connected_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest index in its component. Edges must be given in both directions."""
    roots = np.arange(count)
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, a, roots[b])
        roots = roots[roots]
    return roots


def _verify(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    """Return each linked node's number of ``links`` in this tile, including copies, and its component's ``root``."""
    tile = tile.sort_by("node")
    nodes, cores, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "core", "copies", "block")
    )
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    leaders = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)

    # Assign each pair to the group of its first matching band so that it is counted only once.
    band_matches = leaders[left, None, :] == leaders[None, right, :]
    is_linked = band_matches.any(axis=2) & (
        leaders[left[:, None], band_matches.argmax(axis=2)] == leader
    )
    is_linked &= cores[left, None] != cores[right]
    if low == high:
        is_linked = np.triu(is_linked, 1)
    if is_linked.any():
        is_linked &= (
            _jaccard_similarities(list(_ngram_sets(tile["text"], n)), left, right)
            >= threshold
        )

    left_idx, right_idx = np.nonzero(is_linked)
    src = np.concatenate([left[left_idx], right[right_idx]])
    dst = np.concatenate([right[right_idx], left[left_idx]])
    link_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[_connected_components(len(nodes), src, dst)[has_links]],
            "links": link_counts[has_links],
        }
    )


def verified_links(
    candidates: DataFrame, n: int, threshold: float, closeness: float
) -> DataFrame:
    """Verify candidates and return rows of a ``node``, a partial count of its ``links``, and a connected ``root``.

    Each candidate has ``node``, ``text``, its n-gram count (``size``), its number of ``copies``, and
    its buckets' ``leaders`` and total size (``company``). Connectivity is correct if ``closeness``, the
    similarity cutoff for cores, is at least ``threshold``. Link counts are correct only if the cutoff
    allows at most half that distance, i.e. ``closeness >= (1 + threshold) / 2``.
    """
    large_groups = save_step(_large_groups(candidates))
    large_members = save_step(_large_group_members(candidates, large_groups))
    node_labels = save_step(
        _assign_cores(large_members, n, closeness).join(
            _find_isolated_nodes(large_members, n, threshold), "node", "full"
        )
    )
    candidates = lookup_join(candidates, node_labels, "node").withColumn(
        "core", coalesce("core", "node")
    )

    members = with_exists_flag(
        _explode_groups(candidates), large_groups.select("leader"), "in_crowd"
    )
    tiles = _assign_tiles(members.where("loner IS NULL OR NOT in_crowd")).groupBy(
        "leader", "low", "high"
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _verify(tile, n, threshold), "node long, root long, links long"
    )
    return tile_links.union(_links_within_cores(candidates))
