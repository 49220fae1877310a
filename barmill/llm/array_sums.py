"""Sum per-task arrays, such as gradients, without collecting them all on one machine."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_VALUES = 2**13
_BLOCK_SCHEMA = "start bigint, block binary"


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's batches and sum the resulting arrays.

    The arrays are split into blocks and aggregated in a shuffle, so only the total is collected.
    """

    def serialize_block(start: int, block: np.ndarray) -> dict:
        return {"start": start, "block": block.tobytes()}

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches).astype(dtype, copy=False).ravel()
        blocks = {
            i: values[i : i + BLOCK_VALUES] for i in range(0, len(values), BLOCK_VALUES)
        }
        if nonzero_blocks := [
            serialize_block(i, block) for i, block in blocks.items() if block.any()
        ]:
            yield pa.RecordBatch.from_pylist(nonzero_blocks)

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, total = 0, 0
        for batch in batches:
            start = batch["start"][0].as_py()
            total += sum(
                np.frombuffer(block.as_buffer(), dtype) for block in batch["block"]
            )
        yield pa.RecordBatch.from_pylist([serialize_block(start, total)])

    sums = (
        df.mapInArrow(compute_blocks, _BLOCK_SCHEMA)
        .groupBy("start")
        .applyInArrow(sum_blocks, _BLOCK_SCHEMA)
    )
    result = np.zeros(shape, dtype)
    for start, block in sums.collect():
        result.ravel()[start : start + BLOCK_VALUES] = np.frombuffer(block, dtype)
    return result
