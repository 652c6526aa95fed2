"""Suffix-array deduplication: remove every long substring that occurs more than once (Lee et al., 2022).

The suffix array is built bucket by bucket and is never fully materialized:

1. Suffixes are bucketed by their anchor (minimizer), the short substring with the lowest hash in their first
   ``min_length`` bytes. Equal suffixes share an anchor. So do long runs of adjacent suffixes, so each run is
   shuffled as a single text segment.
2. Non-periodic runs with a unique anchor cannot match and are filtered out. The rest are joined to their text.
3. Tasks sort one bucket at a time, breaking long ties with the ranks of a difference-cover sample. Suffixes that
   share their first ``min_length`` bytes are duplicates.
4. Skewed anchors that exceed the bucket size are salted across several buckets. Each bucket sorts its share and
   emits a 128-bit digest per distinct suffix. Digests found in more than one bucket are duplicates as well.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from sunledger.llm.arrays import (
    HASH_MULTIPLIER,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from sunledger.llm.difference_cover import MIN_DEPTH, sort_suffixes, sliding_uint64_view
from sunledger.llm.rows import row_key, wrapped
from sunledger.llm.texts import text_slices
from sunledger.operators.lookup import fits_broadcast, with_group_totals
from sunledger.workspace import stored, temporary_tables

MIN_LENGTH = 200

# Maximum bytes of text per anchor in one bucket. The average bucket is half this size.
BUCKET_BYTES = 2**21

_SUFFIXES_PER_BATCH = 2**16
_KEY_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>"


def _to_utf8_bytes(column: str) -> Column:
    return coalesce(column, lit("")).cast("binary")


def _compute_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's anchor hash and whether the suffix starts with its anchor."""
    hashes = mix64(sliding_uint64_view(data))
    width = 8
    while 2 * width <= length // 3:
        hashes = hashes[:-width] * (HASH_MULTIPLIER + np.uint64(width)) + hashes[width:]
        width *= 2
    min_hashes = hashes
    window_size, n_candidates = 1, length - width + 1
    while window_size < n_candidates:
        step = min(window_size, n_candidates - window_size)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_size += step
    return min_hashes, hashes[: len(min_hashes)] == min_hashes


def _find_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of suffixes that share an anchor. A ``periodic`` run repeats its anchor and may match itself."""
    for batch in batches:
        data, offsets = flatten_binary_array(batch["text"])
        doc_bounds = np.concatenate([offsets, offsets - length + 1])
        for base in range(0, len(data) - length + 1, _SUFFIXES_PER_BATCH):
            anchors, at_anchor = _compute_anchors(
                data[base : base + _SUFFIXES_PER_BATCH + length - 1], length
            )
            is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
            is_boundary[
                doc_bounds[(doc_bounds >= base) & (doc_bounds < base + len(anchors))]
                - base
            ] = True
            bounds = np.flatnonzero(is_boundary)
            starts = bounds[:-1]
            row_idx = np.searchsorted(offsets, base + starts, "right") - 1
            runs = {
                "key": batch["key"].take(row_idx),
                "anchor": anchors[starts].view(np.int64),
                "start": (base + starts - offsets[row_idx]).astype(np.int32),
                "size": (np.diff(bounds) + length - 1).astype(np.int32),
                "periodic": np.logical_or.reduceat(
                    at_anchor & ~is_boundary[1:], starts
                ),
            }
            yield pa.record_batch(runs).filter(
                base + starts + length <= offsets[row_idx + 1]
            )


def _select_candidate_runs(runs: DataFrame, bucket_bytes: int) -> DataFrame:
    """Return the runs that may contain duplicates, each with its salted bucketing key ``lot``."""
    candidates = with_group_totals(
        runs,
        ["anchor"],
        "key",
        "weight > 1",
        weight=expr("sum(IF(periodic, 2, 1))"),
        total=F.sum("size"),
    )
    return candidates.selectExpr(
        "key",
        "start",
        "size",
        f"total > {bucket_bytes} AS salted",
        f"xxhash64(anchor, pmod(xxhash64(key, start), ceil(total / {bucket_bytes}))) AS lot",
    )


def _extract_run_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = flatten_binary_array(batch["text"])
        runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
        row_idx = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
        starts, text = offsets[row_idx] + runs["start"].to_numpy(), data.tobytes()
        segments = [
            text[start : start + size]
            for start, size in zip(starts.tolist(), runs["size"].to_numpy())
        ]
        yield runs.append_column("key", batch["key"].take(row_idx)).append_column(
            "text", pa.array(segments, pa.binary())
        )


def _find_bucket_repeats(bucket: pa.Table, length: int) -> pa.Table:
    """Return a bucket's repeated spans, plus a span with a digest for each distinct suffix of a salted anchor."""
    # Deduplicate segments before sorting; every suffix of a duplicate segment is already known to repeat.
    segments = bucket["text"].combine_chunks().dictionary_encode()
    codes = segments.indices.to_numpy()
    _, first_run, counts = np.unique(codes, return_index=True, return_counts=True)
    data, offsets = flatten_binary_array(segments.dictionary)
    n_suffixes = np.diff(offsets) - length + 1
    positions = concat_ranges(offsets[:-1], n_suffixes)
    suffixes = sort_suffixes(data, positions, length)

    def build_spans(
        run_idx: np.ndarray, first: np.ndarray, last: np.ndarray, digests: pa.Array
    ) -> pa.Table:
        shift = bucket["start"].to_numpy()[run_idx] - offsets[codes[run_idx]]
        columns = [
            bucket["key"].take(run_idx),
            first + shift,
            last + shift + length,
            digests,
        ]
        return pa.table(columns, ["key", "start", "end", "name"])

    is_repeated = np.zeros(len(data), bool)
    is_repeated[positions] = np.repeat(counts > 1, n_suffixes)
    is_repeated[suffixes.positions[suffixes.tied()]] = True
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    span_offsets = np.searchsorted(starts, offsets)
    n_spans = np.diff(span_offsets)[codes]
    run_idx = np.repeat(np.arange(len(codes)), n_spans)
    span_idx = concat_ranges(span_offsets[codes], n_spans)
    repeated_spans = build_spans(
        run_idx,
        starts[span_idx],
        ends[span_idx] - 1,
        pa.nulls(len(run_idx), pa.binary()),
    )

    is_salted = np.repeat(bucket["salted"].to_numpy()[first_run], np.diff(offsets))
    distinct = suffixes.positions[suffixes.opens_class & is_salted[suffixes.positions]]
    digests = pa.array(
        [xxhash.xxh3_128_digest(data[pos : pos + length]) for pos in distinct.tolist()],
        pa.binary(),
    )
    hashed_spans = build_spans(
        first_run[np.searchsorted(offsets, distinct, "right") - 1],
        distinct,
        distinct,
        digests,
    )
    return pa.concat_tables([repeated_spans, hashed_spans])


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each key's overlapping or adjacent spans into sorted ``bounds`` (start, end, start, end, ...)."""
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = spans.withColumn("reached", F.max("end").over(preceding_rows))
    gap = "IF(reached IS NULL, array(start), IF(start > reached, array(reached, start), NULL))"
    return with_max_end.groupBy("key").agg(
        expr(f"sort_array(flatten(collect_list({gap})) || array(max(end))) AS bounds")
    )


def _find_repeated_bounds(docs: DataFrame, length: int, bucket_bytes: int) -> DataFrame:
    if length < MIN_DEPTH:
        raise ValueError(f"repeats must be at least {MIN_DEPTH} bytes long")
    texts = docs.select(row_key(), _to_utf8_bytes("text").alias("text"))
    with temporary_tables(docs.sparkSession) as store:
        run_schema = (
            f"{_KEY_SCHEMA}, anchor bigint, start int, size int, periodic boolean"
        )
        runs = store(
            texts.mapInArrow(functools.partial(_find_runs, length=length), run_schema)
        )
        candidates = store(_select_candidate_runs(runs, bucket_bytes))
        n_buckets = (
            2
            * candidates.selectExpr("coalesce(sum(size), 0)").first()[0]
            // bucket_bytes
            + 1
        )
        runs_by_key = candidates.groupBy("key").agg(
            expr(
                f"collect_set(struct(start, size, salted, pmod(lot, {n_buckets}) AS bucket)) AS runs"
            )
        )
        spans = (
            texts.join(runs_by_key, "key")
            .mapInArrow(
                _extract_run_segments,
                f"start int, size int, salted boolean, bucket bigint, {_KEY_SCHEMA}, text binary",
            )
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket: _find_bucket_repeats(bucket, length),
                f"{_KEY_SCHEMA}, start bigint, end bigint, name binary",
            )
        )
        spans = store(spans)
        digest_matches = with_group_totals(
            spans.filter("name IS NOT NULL"), ["name"], "key", "n > 1", n=count("*")
        )
        bounds = stored(
            _merge_spans(
                spans.filter("name IS NULL").unionByName(digest_matches.drop("n"))
            )
        )
    return broadcast(bounds) if fits_broadcast(bounds) else bounds


def _remove_spans(text: Column, bounds: Column, whole_characters: bool) -> Column:
    """Return the bytes outside ``bounds``. With ``whole_characters``, also drop partially removed characters."""

    def remove_from_batch(texts: pa.Array, batch_bounds: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(texts)
        output = pa.BufferOutputStream()
        sizes = np.zeros(len(texts), np.int64)
        for row_idx, row_bounds in enumerate(batch_bounds.to_pylist()):
            row_bounds = [0, *(row_bounds or ()), None]
            source = data[offsets[row_idx] : offsets[row_idx + 1]].data
            for start, end in zip(row_bounds[::2], row_bounds[1::2]):
                segment = source[start:end]
                needs_trim = whole_characters and len(row_bounds) > 2
                sizes[row_idx] += output.write(
                    str(segment, "utf-8", "ignore").encode() if needs_trim else segment
                )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(sizes).astype(np.int32)),
            output.getvalue(),
        ]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)

    return arrow_udf(remove_from_batch, "binary")(text, bounds)


def find_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the repeated ``spans`` (start, end) and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is repeated if it lies in a substring of ``min_length`` bytes that also occurs at
    another position, in the same row or any other. All occurrences count, so duplicate rows lose all their text.
    Spans are maximal, sorted and end-exclusive. Null texts are treated as empty, texts under ``min_length`` are
    unchanged, and long texts are not truncated. IDs may be null or duplicated, other columns are ignored, and
    empty input produces empty output.
    """
    texts = docs.select(row_key(), _to_utf8_bytes("text").alias("text"))
    spans = """filter(transform(coalesce(bounds, array()), (start, i) -> struct(start, get(bounds, i + 1) AS end)),
                      (span, i) -> i % 2 = 0)"""
    return texts.join(
        _find_repeated_bounds(docs, min_length, bucket_bytes), "key", "left"
    ).select(
        "key.doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        expr(spans).alias("spans"),
        _remove_spans(col("text"), col("bounds"), whole_characters=False).alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``, extending them to character boundaries.

    Rows left empty or whitespace-only by the removal are dropped. Rows without repeats (including null texts)
    and all other columns are unchanged.
    """
    joined = wrapped(docs).join(
        _find_repeated_bounds(docs, min_length, bucket_bytes), "key", "left"
    )
    has_repeats = col("bounds").isNotNull()
    deduped_text = _remove_spans(
        when(has_repeats, _to_utf8_bytes("row.text")),
        col("bounds"),
        whole_characters=True,
    ).cast("string")
    # The explode prevents the optimizer from evaluating the UDF a second time for the filter.
    deduped = joined.select(
        "row", has_repeats.alias("touched"), explode(array(deduped_text)).alias("kept")
    )
    text = expr("IF(touched, kept, row.text)")
    filtered = deduped.filter(~col("touched") | col("kept").rlike(r"\S"))
    return filtered.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
