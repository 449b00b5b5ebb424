"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Compute each text's band hashes, and collapse texts with the same words into one node.
2. Shuffle nodes by band hash. A bucket with several nodes is identified by its leader, the smallest node id.
3. Verify nodes that share a bucket against their full n-gram sets; see ``jaccard_links``.
4. Take the connected components of the links as the near-duplicate clusters.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
    try_element_at,
)

from hirestream.llm.corpus import (
    document_key,
    join_by_document,
    pack_columns,
    save_step,
    unpack_columns,
)
from hirestream.llm.hashing import map_texts, mix64, struct_array
from hirestream.llm.jaccard_links import verified_links, word_ngrams
from hirestream.operators.components import connected_components
from hirestream.operators.groups import top_per_key
from hirestream.operators.joins import lookup_join


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Choose the band count and rows per band that find a pair at ``threshold`` with probability ``recall``.

    More rows per band mean fewer false positives, so this uses as many as ``max_hashes`` allows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1).")
    for rows_per_band in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows_per_band + 1):
            if 1 - (1 - threshold**rows_per_band) ** bands >= recall:
                return bands, rows_per_band
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}."
    )


def _compute_signatures(
    texts: list[str], n: int, bands: int, rows_per_band: int
) -> pa.Array:
    ngrams = word_ngrams(texts, n)
    has_ngrams = ngrams.sizes() > 0
    values = (ngrams.values >> np.uint64(32)).astype(np.uint32)
    starts = ngrams.bounds[:-1][has_ngrams]
    minhashes = np.zeros((bands * rows_per_band, len(texts)), np.uint64)
    for hash_index, (multiplier, offset) in enumerate(
        mix64(np.arange(bands * rows_per_band)).view(np.uint32).reshape(-1, 2)
    ):
        minhashes[hash_index, has_ngrams] = np.minimum.reduceat(
            values * (multiplier | np.uint32(1)) + offset, starts
        )

    band_hashes = mix64(np.arange(bands))[:, None]
    for row in minhashes.reshape(rows_per_band, bands, len(texts)):
        band_hashes = mix64(band_hashes ^ row)
    digests = [
        xxhash.xxh3_128_digest(text_ngrams.tobytes())
        for text_ngrams in np.split(ngrams.values, ngrams.bounds[1:])[:-1]
    ]
    return struct_array(
        digest=pa.array(digests, pa.binary()),
        size=ngrams.sizes(),
        buckets=pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * bands,
            band_hashes.T.ravel().view(np.int64),
        ),
    )


def _find_lsh_candidates(nodes: DataFrame) -> DataFrame:
    """Find nodes that share a bucket, with their per-band ``leaders`` and total shared bucket size (``company``)."""
    band_entries = nodes.select("node", posexplode("buckets").alias("band", "bucket"))
    buckets = band_entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("members")
    )
    node_leaders = (
        lookup_join(
            band_entries, save_step(buckets.where("members > 1")), "bucket", "inner"
        )
        .groupBy("node")
        .agg(
            map_from_entries(collect_list(struct("band", "leader"))).alias("led"),
            F.sum("members").alias("company"),
        )
    )
    leaders = transform(
        "buckets", lambda _, band: coalesce(try_element_at("led", band), "node")
    )
    return nodes.join(node_leaders, "node").select(
        "doc", "node", "copies", "size", "company", leaders.alias("leaders")
    )


def _cluster_documents(
    docs: DataFrame,
    n: int,
    threshold: float,
    recall: float,
    max_hashes: int,
    closeness: float,
) -> DataFrame:
    """Return each row's key ``doc``, the key of the ``first`` document in its cluster, and ``n_links``."""
    bands, rows_per_band = choose_bands(threshold, recall, max_hashes)
    texts = docs.select(document_key().alias("doc"), "text")
    signature = map_texts(
        lambda chunk: _compute_signatures(chunk, n, bands, rows_per_band),
        "text",
        "digest binary, size long, buckets array<long>",
    )
    doc_signatures = save_step(
        texts.select("doc", signature.alias("signature")).select("doc", "signature.*")
    )
    nodes = doc_signatures.where("size > 0").groupBy("digest", "size", "buckets")
    nodes = nodes.agg(F.min("doc").alias("doc"), count("*").alias("copies"))
    nodes = save_step(nodes.withColumn("node", monotonically_increasing_id()))

    candidates = join_by_document(
        top_per_key(texts, ["doc"], ["doc"], 1), save_step(_find_lsh_candidates(nodes))
    )
    links = save_step(
        verified_links(
            save_step(candidates.drop("doc", "place")), n, threshold, closeness
        )
    )
    components = connected_components(
        links.where("node != root").select("node", "root").toDF("a", "b")
    )
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )

    members = nodes.drop("buckets").join(linked_nodes, "node", "left")
    members = save_step(
        members.where("copies > 1 OR links > 0").withColumn(
            "of", coalesce("component", "node")
        )
    )
    clusters = lookup_join(
        members, members.groupBy("of").agg(F.min("doc").alias("first")), "of"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    clusters = save_step(clusters.select("digest", "first", n_links.alias("n_links")))
    return lookup_join(
        doc_signatures.select("doc", "digest"), clusters, "digest"
    ).select(
        "doc",
        coalesce("first", "doc").alias("first"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 128,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and ``n_links``, the number of other rows similar to it.

    Two rows are linked if their sets of lower-cased word ``n``-grams have a Jaccard similarity of
    at least ``threshold``. There are no false positives. A pair at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. A cluster is a connected
    component of the links, and ``class_id`` is its smallest id.

    A text with fewer than ``n`` words is a single n-gram. Null texts and texts without words have
    no links. Duplicate rows count as copies of each other. Null and duplicate ids are preserved, and
    ``class_id`` is null only if every id in the cluster is null. Long texts are compared in full,
    other columns are ignored, and empty input gives empty output.

    The cost is linear for exact duplicates, close variants of one text and texts that only share a
    template. Any other g texts in one bucket need O(g^2) comparisons, distributed across tasks.
    """
    clusters = _cluster_documents(
        docs, n, threshold, recall, max_hashes, closeness=(1 + threshold) / 2
    )
    return clusters.select(
        "doc.doc_id", col("first.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 128,
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster that ``jaccard_join`` finds.

    The row with the smallest ``doc_id`` (nulls last) is kept. Ties are broken by a hash of the text,
    then by the other columns, and identical rows are deduplicated. Texts without words match nothing,
    so they are kept. Columns of any name pass through, and empty input gives empty output.
    """
    # Link counts are not needed here, so cores can use the lowest similarity cutoff.
    clusters = _cluster_documents(
        docs, n, threshold, recall, max_hashes, closeness=threshold
    )
    canonical_keys = clusters.where("doc = first").select("doc").distinct()
    tiebreaker = col("row").dropFields("text").cast("string")
    unique_docs = top_per_key(
        pack_columns(docs, doc=document_key()), ["doc"], [tiebreaker], 1
    )
    return unpack_columns(join_by_document(unique_docs, save_step(canonical_keys)))
