"""Item co-occurrence counts, computed by matrix multiplication instead of enumerating pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size

# Maximum number of cells in any matrix that a task holds in memory.
_MATRIX_CELLS = 4_000_000


def count_cooccurrences(
    baskets: DataFrame, items_col: str, max_cells: int = _MATRIX_CELLS
) -> DataFrame:
    """Count the baskets that contain both ``item_a`` and ``item_b``, as column ``shared``.

    ``items_col`` is an array of distinct bigints. The result has one row per co-occurring pair with
    ``item_a <= item_b``, so rows where the two are equal give each item's basket count.

    Each task converts thousands of baskets at a time into a binary incidence matrix and multiplies it
    by its transpose. Shuffle size scales with the output, not with the number of pairs in each basket.
    """

    def count_chunk(
        items: np.ndarray, basket_indices: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        item_ids, item_indices = np.unique(items, return_inverse=True)
        incidence = np.zeros(
            (len(item_ids), basket_indices.max() + 1), dtype=np.float32
        )
        incidence[item_indices, basket_indices] = 1
        block_size = max(1, max_cells // len(item_ids))
        for offset in range(0, len(item_ids), block_size):
            counts = np.triu(
                incidence[offset : offset + block_size] @ incidence[offset:].T
            )
            a, b = counts.nonzero()
            columns = [
                item_ids[offset + a],
                item_ids[offset + b],
                counts[a, b].astype(np.int64),
            ]
            yield pa.record_batch(columns, names=["item_a", "item_b", "shared"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_lists = batch.column(0)
            chunk_size = max(1, max_cells // len(item_lists.flatten().unique()))
            for start in range(0, len(item_lists), chunk_size):
                chunk = item_lists.slice(start, chunk_size)
                yield from count_chunk(
                    chunk.flatten().to_numpy(), chunk.value_parent_indices().to_numpy()
                )

    non_empty_baskets = baskets.select(items_col).where(array_size(items_col) > 0)
    partial_counts = non_empty_baskets.mapInArrow(
        count_partition, "item_a long, item_b long, shared long"
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("shared").alias("shared")
    )
