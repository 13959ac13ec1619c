"""Find the small fraction of fingerprints that occur in more than one document.

A corpus yields a fingerprint every few bytes, which is too many to shuffle as individual rows. Instead, tasks pack
them into binary arrays by bucket, and each bucket is sorted independently.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from meteomart.llm.arrays import to_binary_array, flatten_bytes, find_runs, splitmix64
from meteomart.llm.batches import limit_arrow_batch_size

Occurrences = dict[str, np.ndarray]

OCCURRENCES_PER_BUCKET = 2**19
_BUCKETS_PER_TASK = 4
# Above this limit, each task processes more buckets sequentially.
_MAX_TASKS = 2**17


def _flag_shared_keys(
    keys: np.ndarray, doc_ids: np.ndarray, known_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the occurrences with a shared key, and the index of each key's first occurrence.

    A key is shared if it appears in multiple documents or any of its occurrences is flagged in ``known_shared``.
    """
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    doc_ids = doc_ids[order]
    implies_shared = known_shared[order] | (
        doc_ids != np.repeat(doc_ids[starts], lengths)
    )
    is_shared = np.empty(len(keys), bool)
    is_shared[order] = np.repeat(
        np.logical_or.reduceat(implies_shared, starts), lengths
    )
    return is_shared, np.minimum.reduceat(order, starts)


def _pack_occurrences(occurrences: Occurrences, num_buckets: int) -> pa.RecordBatch:
    keys = occurrences["key"]
    doc_ids = occurrences["doc"]
    known_shared, first_idx = _flag_shared_keys(
        keys, doc_ids, np.zeros(len(keys), bool)
    )
    # Occurrences already known to be shared need not be co-located, so salt them to avoid skew from hot keys.
    # One per key stays unsalted to propagate the shared flag to the key's other occurrences.
    should_salt = known_shared.copy()
    should_salt[first_idx] = False
    partition_keys = keys.view(np.uint64).copy()
    partition_keys[should_salt] += splitmix64(doc_ids[should_salt].view(np.uint64))
    bucket_ids = (splitmix64(partition_keys) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )

    order = np.argsort(bucket_ids, kind="stable")
    starts, _ = find_runs(bucket_ids[order])
    offsets = np.append(starts, len(order))
    packed = {
        name: to_binary_array(values[order], offsets)
        for name, values in (occurrences | {"known": known_shared}).items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), **packed}
    )


def find_shared_occurrences(
    df: DataFrame,
    extract: Callable[[pa.RecordBatch], Iterator[Occurrences]],
    expected: int,
    payload: dict[str, type] | None = None,
) -> DataFrame:
    """Return ``key``, ``doc`` and the payload columns for each occurrence whose key appears in multiple documents.

    ``extract`` converts a record batch to arrays with those names; ``key`` and ``doc`` are ``int64``. ``expected`` is
    the estimated total number of occurrences. It determines the bucket count and does not affect the result.
    """
    dtypes = {"key": np.int64, "doc": np.int64, **(payload or {})}
    min_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(min_tasks * _BUCKETS_PER_TASK, expected // OCCURRENCES_PER_BUCKET)
    num_tasks = min(num_buckets // _BUCKETS_PER_TASK, _MAX_TASKS)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for occurrences in extract(batch):
                if len(occurrences["key"]):
                    typed = {
                        name: occurrences[name].astype(dtype, copy=False)
                        for name, dtype in dtypes.items()
                    }
                    yield _pack_occurrences(typed, num_buckets)

    def filter_shared(bucket: pa.Table) -> pa.Table:
        columns = {
            name: flatten_bytes(bucket[name])[0].view(dtype)
            for name, dtype in (dtypes | {"known": bool}).items()
        }
        is_shared, _ = _flag_shared_keys(
            columns["key"], columns["doc"], columns.pop("known")
        )
        return pa.table({name: values[is_shared] for name, values in columns.items()})

    limit_arrow_batch_size(df.sparkSession)
    # An occurrence's bucket depends on the rest of its batch, so sort to keep task retries deterministic.
    sorted_df = df.sortWithinPartitions(*df.columns)
    packed = sorted_df.mapInArrow(
        pack_partition,
        ", ".join(["bucket long", *(f"{name} binary" for name in [*dtypes, "known"])]),
    )
    schema = from_arrow_schema(
        pa.schema({name: pa.from_numpy_dtype(dtype) for name, dtype in dtypes.items()})
    )
    return (
        packed.repartition(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(filter_shared, schema)
    )
