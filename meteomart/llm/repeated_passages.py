"""Exact substring deduplication across documents, using sharded suffix arrays.

A window is a substring of the minimum match length. Identical windows across the corpus must land in the same shard:

1. Each window has an anchor (minimizer), the minimum hash of its half-length substrings. Identical windows share an
   anchor, and adjacent windows usually do, so a text splits into short overlapping segments with one anchor each.
2. Segments whose anchor is unique to one document cannot contain a duplicate. The rest are sharded by anchor.
3. A shard's suffix array makes identical windows adjacent, and the longest common prefixes give the group boundaries.
   All windows in a group are removed, except those in its earliest document.

Hot anchors with more text than fits in a shard, such as those of a boilerplate footer, fall back to grouping their
windows in Spark, which gives the same result without collecting them in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from meteomart.llm.arrays import (
    to_binary_array,
    chunks,
    flatten_bytes,
    flatten_values,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    splitmix64,
    rebatch_by_key,
)
from meteomart.llm.columns import (
    let,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from meteomart.llm.copies import find_duplicate_texts, hash_documents, deduplicate_texts
from meteomart.llm.shared_keys import Occurrences, find_shared_occurrences
from meteomart.llm.suffix_array import permuted_lcp, suffix_array
from meteomart.operators.lookups import with_join_hint
from meteomart.storage import store, temporary_folder

SHARD_BYTES = 2**20

_HASHING_CHUNK = 2**16
_CHUNKS_PER_BATCH = 2**7
_MAX_WINDOWS_PER_SEGMENT = 2**10
_NO_DOCUMENT = np.iinfo(np.int64).max
_SPAN_SCHEMA = "doc long, version long, start int, end int"


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The two ranges being combined may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width += step
    return values


def _compute_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the anchor hash of every window in a byte array."""

    def combine_hashes(
        left: np.ndarray, right: np.ndarray, current_width: int
    ) -> np.ndarray:
        return left * np.uint64(pow(0x9E3779B97F4A7C15, current_width, 2**64)) + right

    ngram_size = (window_size + 1) // 2
    hashes = _sliding_reduce(
        splitmix64(np.arange(1, 257, dtype=np.uint64)).take(data),
        ngram_size,
        combine_hashes,
    )
    return _sliding_reduce(
        hashes.view(np.int64),
        window_size - ngram_size + 1,
        lambda left, right, _: np.minimum(left, right),
    )


def _split_into_segments(
    texts: pa.RecordBatch, window_size: int
) -> Iterator[Occurrences]:
    """Yield each segment's anchor (``key``), document, start and size. Every window is in exactly one segment."""
    data, offsets = flatten_bytes(texts["bytes"])
    doc_ids, buffer = texts["doc"].to_numpy(), []
    for chunk_start in range(0, len(data) - window_size + 1, _HASHING_CHUNK):
        anchors = _compute_anchors(
            data[chunk_start : chunk_start + _HASHING_CHUNK + window_size - 1],
            window_size,
        )
        is_boundary = np.append(True, anchors[1:] != anchors[:-1])
        is_boundary[::_MAX_WINDOWS_PER_SEGMENT] = True
        doc_boundaries = (
            np.concatenate([offsets, offsets - window_size + 1]) - chunk_start
        )
        is_boundary[
            doc_boundaries[(doc_boundaries >= 0) & (doc_boundaries < len(anchors))]
        ] = True

        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries + chunk_start
        sizes = np.diff(boundaries, append=len(anchors)) + window_size - 1
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        within_doc = starts + sizes <= offsets[row_idx + 1]
        buffer.append(
            np.stack(
                [
                    anchors[boundaries],
                    doc_ids[row_idx],
                    starts - offsets[row_idx],
                    sizes,
                ]
            )[:, within_doc]
        )
        if (
            len(buffer) == _CHUNKS_PER_BATCH
            or chunk_start + _HASHING_CHUNK > len(data) - window_size
        ):
            yield dict(zip(("key", "doc", "start", "size"), np.hstack(buffer)))
            buffer = []


def _find_shared_segments(
    texts: DataFrame, window_size: int, total_bytes: int, temp_dir: str
) -> DataFrame:
    """Return the segments whose anchor occurs in multiple documents, with their bytes."""
    occurrences = find_shared_occurrences(
        texts.select("doc", "bytes"),
        lambda batch: _split_into_segments(batch, window_size),
        expected=4 * total_bytes // (window_size + 3),
        payload={"start": np.int32, "size": np.int32},
    )
    by_doc = (
        store(occurrences, temp_dir)
        .groupBy("doc")
        .agg(collect_list(struct("key", "start", "size")).alias("places"))
    )

    def extract_segment(data: Column, span: Column) -> Column:
        segment = substring(data, span["start"] + 1, span["size"])
        return struct(
            span["key"].alias("key"),
            span["start"].alias("start"),
            segment.alias("piece"),
        )

    # Reading a binary column copies it, so bind it once to avoid a copy per segment.
    segment_array = let(
        col("bytes"),
        lambda data: transform("places", lambda span: extract_segment(data, span)),
    )
    segments = texts.join(by_doc.hint("merge"), "doc").select(
        "doc", "version", inline(segment_array)
    )
    # Texts that share an id are also sliced at each other's offsets. This only adds real substrings and short tails.
    return segments.filter(length("piece") >= window_size)


def _min_doc_per_window(
    data: np.ndarray, doc_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """For each position, return the minimum of ``doc_ids`` over all positions with an identical window."""
    order = suffix_array(data)
    group_starts = np.flatnonzero(permuted_lcp(data, order)[order] < window_size)
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.minimum.reduceat(doc_ids[order], group_starts).repeat(
        np.diff(group_starts, append=len(data))
    )
    return min_doc_ids


def _find_shard_spans(shard: pa.Table, window_size: int) -> pa.RecordBatch:
    """Find the spans of a shard's segments covered by a window that also occurs in an earlier document."""
    doc_ids, versions, starts = (
        shard[name].to_numpy() for name in ("doc", "version", "start")
    )
    encoded = shard["piece"].combine_chunks().dictionary_encode()
    (data, offsets), dict_idx = (
        flatten_bytes(encoded.dictionary),
        encoded.indices.to_numpy(),
    )

    window_counts = np.diff(offsets)[dict_idx] - window_size + 1
    row_idx = np.repeat(np.arange(len(shard)), window_counts)
    positions = concat_ranges(offsets[dict_idx], window_counts)
    min_doc_ids = np.full(len(data), _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, positions, doc_ids[row_idx])
    is_duplicate = (
        _min_doc_per_window(data, min_doc_ids, window_size)[positions]
        < doc_ids[row_idx]
    )

    run_starts, run_lengths = find_runs(row_idx, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    row_idx = row_idx[run_starts]
    span_starts = (
        starts[row_idx] + positions[run_starts] - offsets[dict_idx[row_idx]]
    ).astype(np.int32)
    ends = (span_starts + run_lengths + window_size - 1).astype(np.int32)
    return pa.record_batch(
        {
            "doc": doc_ids[row_idx],
            "version": versions[row_idx],
            "start": span_starts,
            "end": ends,
        }
    )


def _spans_by_suffix_arrays(
    segments: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    def find_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, anchor_offsets in rebatch_by_key(batches, "key"):
            for anchors in chunks(
                flatten_bytes(table["piece"])[1][anchor_offsets], shard_bytes
            ):
                yield _find_shard_spans(
                    table[anchor_offsets[anchors.start] : anchor_offsets[anchors.stop]],
                    window_size,
                )

    return (
        segments.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(find_partition_spans, _SPAN_SCHEMA)
    )


def _spans_by_grouping(
    segments: DataFrame, window_size: int, temp_dir: str
) -> DataFrame:
    """Find duplicate spans using aggregations and joins instead of suffix arrays.

    Later copies of a segment are flagged in full, and its first copy is checked window by window.
    """

    def with_earliest_doc(df: DataFrame) -> DataFrame:
        return df.join(
            store(df.groupBy("piece").agg(F.min("doc").alias("earliest")), temp_dir),
            "piece",
        )

    is_duplicate = col("doc") > col("earliest")
    window_offset = col("shift")
    annotated_segments = with_earliest_doc(store(segments.drop("key"), temp_dir))
    windows = (
        annotated_segments.filter(~is_duplicate)
        .withColumn("shift", explode(sequence(lit(0), length("piece") - window_size)))
        .withColumns(
            {
                "start": col("start") + window_offset,
                "piece": substring("piece", window_offset + 1, window_size),
            }
        )
        .drop("shift", "earliest")
    )
    duplicates = annotated_segments.unionByName(with_earliest_doc(windows)).filter(
        is_duplicate
    )
    return duplicates.select(
        "doc", "version", "start", (col("start") + length("piece")).alias("end")
    )


def _find_repeated_spans(
    docs: DataFrame, window_size: int, shard_bytes: int, temp_dir: str
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the bytes to remove.

    ``version`` is a content hash that distinguishes texts with the same id.
    """
    docs = docs.withColumns(
        {"bytes": col("text").cast("binary"), "version": xxhash64("text")}
    ).drop("text")
    doc_metadata = store(
        docs.select("doc", "digest", "version", length("bytes").alias("size")), temp_dir
    )
    duplicate_texts = find_duplicate_texts(doc_metadata)
    is_duplicate = col("doc") > col("original")
    duplicate_docs = doc_metadata.join(duplicate_texts, "digest").filter(
        is_duplicate & (col("size") >= window_size)
    )

    total_bytes = doc_metadata.agg(F.sum("size")).first()[0] or 0
    segments = store(
        _find_shared_segments(
            deduplicate_texts(docs, duplicate_texts), window_size, total_bytes, temp_dir
        ),
        temp_dir,
    )
    bytes_per_key = segments.groupBy("key").agg(F.sum(length("piece")).alias("load"))
    hot_keys = with_join_hint(
        bytes_per_key.filter(col("load") > shard_bytes).select("key")
    )
    return (
        duplicate_docs.select(
            "doc", "version", lit(0).alias("start"), col("size").alias("end")
        )
        .unionByName(
            _spans_by_suffix_arrays(
                segments.join(hot_keys, "key", "left_anti"), window_size, shard_bytes
            )
        )
        .unionByName(
            _spans_by_grouping(
                segments.join(hot_keys, "key", "left_semi"), window_size, temp_dir
            )
        )
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove their bytes. Spans must be sorted by start."""
    (data, offsets), (starts, span_offsets), (ends, _) = (
        flatten_bytes(texts),
        flatten_values(starts),
        flatten_values(ends),
    )
    row_idx = np.repeat(np.arange(len(texts)), np.diff(span_offsets))
    # Leave a one-byte gap between texts so that spans never merge across a text boundary.
    padded_offsets = offsets[row_idx] + row_idx
    running_max_end = np.maximum.accumulate(ends + padded_offsets)
    run_starts = np.flatnonzero(
        starts + padded_offsets > np.append(-1, running_max_end[:-1])
    )
    row_idx = row_idx[run_starts]
    starts = starts[run_starts]
    ends = np.maximum.reduceat(ends, run_starts)

    run_offsets = np.searchsorted(run_starts, span_offsets)
    boundaries = np.concatenate(
        ([0], (np.stack([starts, ends]) + offsets[row_idx]).T.ravel(), [len(data)])
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    remaining_bytes = to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[run_offsets]
    )
    removed_spans = to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), run_offsets
    )
    return pa.StructArray.from_arrays(
        [remaining_bytes, removed_spans], ["kept", "removed"]
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs in a document with a smaller id.

    Adds or replaces two columns: ``removed``, the merged spans as UTF-8 byte offsets ``start`` and exclusive ``end``,
    and ``kept``, the remaining bytes. ``kept`` is binary because a span can split a multi-byte character. Substrings
    are matched against the original input and never cross documents. ``shard_bytes`` does not affect the result.

    Null text is treated as empty. Ids must be integers. Rows with the same id are not deduplicated against each other,
    so duplicate rows get identical results. Rows with a null id are left intact and excluded from matching.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    with temporary_folder(docs.sparkSession, "passages") as temp_dir:
        spans = _find_repeated_spans(
            hash_documents(docs, id_column, text_column),
            min_bytes,
            shard_bytes,
            temp_dir,
        )
        sorted_spans = sort_array(collect_set(struct("start", "end")))
        spans_by_text = store(
            spans.groupBy("doc", "version").agg(sorted_spans.alias("spans"))
        )

    temp_column = temp_column_name("found")
    match = col(temp_column)
    text = text_or_empty(text_column)
    joined = docs.join(
        spans_by_text.select(struct("*").alias(temp_column)).hint("merge"),
        (col(id_column) == match["doc"]) & (xxhash64(text) == match["version"]),
        "left",
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "kept binary, removed array<struct<start int, end int>>"
    )
    return with_struct_fields(
        joined,
        remove_spans_udf(
            text.cast("binary"), match["spans"]["start"], match["spans"]["end"]
        ),
    ).drop(temp_column)
