"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of texts."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.llm.documents import text_or_empty

# Processing a slice uses about 20x its text size in memory. _ROW_BYTES adds per-row overhead.
_SLICE_BYTES, _ROW_BYTES = 2 << 20, 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF that returns one value per row."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _slice_texts(texts)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_to_slices, result_type)(text_or_empty())


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map ``func`` over record batches of ``df``. Each call may return any number of rows."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[row_slice]) for row_slice in _slice_texts(batch["text"])
            )

    _limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("text", text_or_empty()).mapInArrow(apply_to_slices, schema)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with cloudpickle, since plain pickle needs its class to be importable."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield row slices of total weight at most ``max_weight``. An oversized row gets its own."""
    offsets = sizes_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at ``starts[i]`` and have length ``sizes[i]``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. An empty segment sums to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def segment_histograms(
    segment_ids: np.ndarray, bins: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return a count matrix with one row per segment and one column per bin."""
    return np.bincount(
        segment_ids * shape[1] + bins, minlength=shape[0] * shape[1]
    ).reshape(shape)


def as_numpy(array: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy. The array must not contain nulls."""
    return array.to_numpy(zero_copy_only=False)


def as_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def as_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def concat_bytes(values: pa.Array, separator: bytes = b"") -> bytes:
    """Concatenate all values of a string or binary array into a single bytes object."""
    single_list = as_list_array(values.cast(pa.binary()), np.array([len(values)]))
    return pc.binary_join(single_list, pa.scalar(separator))[0].as_py()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    The JVM and the Python worker each hold several copies of a batch, so the default costs an
    executor hundreds of megabytes of off-heap memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _slice_texts(texts: pa.Array) -> Iterator[slice]:
    return slice_by_weight(as_numpy(pc.binary_length(texts)) + _ROW_BYTES, _SLICE_BYTES)
