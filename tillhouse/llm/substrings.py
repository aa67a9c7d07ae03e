"""Deduplicate passages across documents using super-k-mer partitioning.

The minimiser of a word window is its short phrase with the lowest hash, so identical windows have
the same minimiser. Adjacent windows usually share a minimiser and are shuffled to its bucket as one
compressed string, a super-k-mer (Li et al., "Memory Efficient Minimum Substring Partitioning",
2013). This shuffles each word about three times instead of fifty. Within a bucket, windows are
sorted by their words; hashes are used only for partitioning, never to test equality.

To limit skew, phrases that are frequent in a sample rank last. Boilerplate buckets therefore only
receive windows entirely inside the boilerplate, and are salted across tasks. Buckets that are
salted or too large to sort at once are deduplicated in chunks. The earliest occurrences of each
window in a chunk (its leaders) are then compared individually across chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    desc,
    explode,
    flatten,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillhouse.folders import materialize
from tillhouse.llm.batches import (
    Tokens,
    mark_run_starts,
    flat_map_texts,
    offsets,
    lookup_indices,
    concat_ranges,
    compute_rolling_hashes,
)
from tillhouse.llm.corpus import WORD_PATTERN, doc_key, let, row_struct
from tillhouse.operators.skew import join_skewed_lookup, sample_for_skew

_PHRASE_WORDS = 7
_MAX_WINDOWS_PER_STRING = 64
_STRINGS_PER_SORT = 2048
_MAX_COMMON_PHRASES = 2**18
_SIGN_BIT = np.int64(-(2**63))
_MAX_ID = 2**63 - 1

_DICTIONARY_BYTES = 2**18
_DICTIONARY_SAMPLE_COUNT = 8192
_DICTIONARY_SAMPLE_PATTERN = r"(?s).{1,500}"


def deduplicate_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `removed` spans and `n_removed` word count.

    A word is removed if it is in a window of `window_words` words that also occurs in a document
    with a smaller id. All comparisons use the original input. Spans are 0-based word offsets with
    an exclusive `end`. Words are removed with their trailing whitespace; other text is unchanged.

    Null, empty and short texts are returned unchanged. Passages are not deduplicated within a text
    or between rows with the same id. A row with a null id can have words removed, but never causes
    removals from other rows.
    """
    return _remove_duplicate_spans(docs, window_words).select(
        "doc.doc_id", "text", "removed", "n_removed"
    )


def drop_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Replace `text` with the result of `deduplicate_passages`, preserving all other columns.

    Rows that had words and have none left after deduplication are dropped.
    """
    deduplicated = _remove_duplicate_spans(docs, window_words)
    remaining = deduplicated.filter(
        (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    updated_row = col("row").withField("text", col("text"))
    return remaining.select(updated_row.alias("row")).select("row.*")


def _remove_duplicate_spans(docs: DataFrame, window_words: int) -> DataFrame:
    spans = sort_array(collect_set(struct("start", "end")))
    removals = materialize(
        _find_duplicate_spans(docs.select(doc_key(), "text"), window_words)
        .groupBy(struct("doc_id", "text_hash").alias("doc"))
        .agg(let(spans, _merge_spans).alias("removed"))
    )
    text = col("row.text")
    removed = col("removed")
    n_removed = aggregate(
        removed, lit(0), lambda acc, span: acc + span.end - span.start
    )
    # Removals grow with the corpus, so never broadcast. A shuffle hash join avoids sorting text.
    return (
        docs.select(row_struct(), doc_key())
        .join(removals.hint("shuffle_hash"), "doc", "left")
        .select(
            "row",
            "doc",
            when(removed.isNull(), text)
            .otherwise(_remove_spans(text, removed))
            .alias("text"),
            coalesce(removed, array()).alias("removed"),
            zeroifnull(n_removed).cast("long").alias("n_removed"),
        )
    )


def _find_duplicate_spans(texts: DataFrame, window_words: int) -> DataFrame:
    """Find word spans covered by windows that occur in an earlier document. Spans may overlap."""
    partitioning = _Partitioning.fit(
        materialize(sample_for_skew(texts, "doc")), window_words
    )
    super_kmers = flat_map_texts(
        texts.select(
            col("doc.doc_id").cast("long").alias("doc_id"), "doc.text_hash", "text"
        ),
        partitioning.super_kmers,
        "minimiser long, ways int, start int, packed binary",
    )
    local_results = materialize(
        super_kmers.repartition(
            "minimiser", pmod(F.hash("doc_id", "text_hash"), col("ways"))
        )
        .sortWithinPartitions("minimiser")
        .mapInArrow(
            partitioning.judge,
            "doc_id long, text_hash long, start int, end int, leader binary",
        )
    )
    leaders = local_results.filter(col("leader").isNotNull()).withColumn(
        "rank", coalesce("doc_id", lit(_MAX_ID))
    )
    min_ranks = leaders.groupBy("leader").agg(F.min("rank").alias("first"))
    cross_chunk_duplicates = join_skewed_lookup(
        leaders, min_ranks, ["leader"], "rank"
    ).filter(col("rank") > col("first"))
    return local_results.filter(col("leader").isNull()).unionByName(
        cross_chunk_duplicates.select(*local_results.columns)
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    start_spans = F.filter(
        spans, lambda span, i: (i == 0) | (get(spans, i - 1).end < span.start)
    )
    end_spans = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1) | (span.end < get(spans, i + 1).start),
    )
    return zip_with(
        start_spans, end_spans, lambda first, last: first.withField("end", last.end)
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans.end, 0)
        ends = array_append(spans.start, size(words))
        remaining = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return concat_ws("", regexp_extract(text, r"^\s*", 0), flatten(remaining))

    return let(
        regexp_extract_all(text, lit(WORD_PATTERN + r"\s*"), 0), join_remaining_words
    )


@dataclass(frozen=True)
class _Partitioning:
    """Partitioning and compression scheme for windows. Affects performance but never results."""

    window_words: int
    common_phrases: np.ndarray
    ways: np.ndarray
    dictionary: bytes

    @classmethod
    def fit(cls, sample: DataFrame, window_words: int) -> _Partitioning:
        """Fit the scheme, using each phrase's document frequency in `sample` as its salt count."""

        def extract_phrase_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            words = Tokens.words(texts)
            row_indices, starts = words.windows(min(_PHRASE_WORDS, window_words))
            return row_indices, _hash_phrases(words, window_words)[starts]

        common_phrases = (
            flat_map_texts(sample, extract_phrase_hashes, "phrase long")
            .groupBy("phrase")
            .agg(count_distinct(xxhash64("doc")).alias("ways"))
            .filter(col("ways") > 1)
            .orderBy(desc("ways"), "phrase")
            .limit(_MAX_COMMON_PHRASES)
            .toArrow()
        )
        hashes = common_phrases["phrase"].to_numpy()
        salt_counts = common_phrases["ways"].to_numpy()
        return cls(
            window_words,
            hashes,
            np.append(salt_counts, 1),
            _build_compression_dictionary(sample),
        )

    def super_kmers(self, texts: pa.Array) -> tuple:
        """Return each super-k-mer's row index, minimiser, salt count, start and compressed text."""
        words = Tokens.words(texts)
        row_indices, starts = words.windows(self.window_words)
        ranks = _hash_phrases(words, self.window_words)
        ranks[lookup_indices(self.common_phrases, ranks) < 0] |= _SIGN_BIT
        phrases_per_window = max(self.window_words - _PHRASE_WORDS, 0) + 1
        minimisers = _sliding_minimum(ranks, phrases_per_window)[starts]

        run_starts, run_lengths = _find_runs(
            mark_run_starts(minimisers) | mark_run_starts(row_indices)
        )
        run_starts, run_lengths = _find_runs(
            concat_ranges(np.zeros_like(run_starts), run_lengths)
            % _MAX_WINDOWS_PER_STRING
            == 0
        )
        row_indices = row_indices[run_starts]
        starts = starts[run_starts]
        minimisers = minimisers[run_starts]
        passages = _join_word_ranges(
            words, starts, starts + run_lengths + self.window_words - 1
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(self.dictionary),
            write_dict_id=False,
        )
        return (
            row_indices,
            minimisers,
            self.ways[lookup_indices(self.common_phrases, minimisers)],
            starts - words.bounds[row_indices],
            [compressor.compress(passage) for passage in passages],
        )

    def judge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans and partial-bucket leaders. Input must be sorted by minimiser."""
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        for chunk in _split_for_sorting(batches):
            if len(chunk := _filter_duplicate_candidates(chunk)):
                encoded = chunk["packed"].dictionary_encode()
                compressed = encoded.dictionary.to_numpy(zero_copy_only=False)
                words = Tokens.words(
                    pa.array([*map(decompressor.decompress, compressed)], pa.string())
                )
                yield from self._judge_windows(chunk, words, encoded.indices.to_numpy())

    def _judge_windows(
        self, chunk: pa.RecordBatch, words: Tokens, text_indices: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        width = self.window_words
        _, starts = words.windows(width)
        window_codes = sliding_window_view(words.codes, width)[starts]
        _, group_ids = np.unique(
            window_codes.view(f"V{window_codes[0].nbytes}").ravel(), return_inverse=True
        )

        window_counts = words.lengths - width + 1
        row_indices = np.repeat(np.arange(len(chunk)), window_counts[text_indices])
        window_indices = concat_ranges(
            offsets(window_counts)[text_indices], window_counts[text_indices]
        )
        word_offsets = concat_ranges(
            chunk["start"].to_numpy(), window_counts[text_indices]
        )
        doc_ids = chunk["doc_id"].fill_null(_MAX_ID).to_numpy()[row_indices]
        min_doc_ids = np.full(len(group_ids), _MAX_ID)
        np.minimum.at(min_doc_ids, group_ids[window_indices], doc_ids)
        is_duplicate = doc_ids > min_doc_ids[group_ids[window_indices]]

        def build_span_batch(
            run_starts: np.ndarray, run_lengths: np.ndarray | int, leaders: list
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices[run_starts]),
                    "text_hash": chunk["text_hash"].take(row_indices[run_starts]),
                    "start": pa.array(word_offsets[run_starts], pa.int32()),
                    "end": pa.array(
                        word_offsets[run_starts] + run_lengths + width - 1, pa.int32()
                    ),
                    "leader": pa.array(leaders, pa.binary()),
                }
            )

        run_starts, run_lengths = _find_runs(
            mark_run_starts(is_duplicate) | mark_run_starts(row_indices)
        )
        run_starts, run_lengths = (
            run_starts[is_duplicate[run_starts]],
            run_lengths[is_duplicate[run_starts]],
        )
        yield build_span_batch(run_starts, run_lengths, [None] * len(run_starts))
        is_partial = chunk["partial"].to_numpy(zero_copy_only=False)
        if len(
            leader_indices := np.flatnonzero(is_partial[row_indices] & ~is_duplicate)
        ):
            leader_starts = starts[window_indices[leader_indices]]
            yield build_span_batch(
                leader_indices,
                1,
                _join_word_ranges(words, leader_starts, leader_starts + width),
            )


def _split_for_sorting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks of bounded size, splitting at bucket boundaries where possible.

    Rows from oversized or salted buckets are flagged as `partial`.
    """
    oversized_buckets = []

    def add_partial_flag(chunk: pa.RecordBatch) -> pa.RecordBatch:
        is_split = np.isin(chunk["minimiser"].to_numpy(), oversized_buckets[-2:])
        return chunk.append_column(
            "partial", pa.array(is_split | (chunk["ways"].to_numpy() > 1))
        )

    pending = []
    for batch in batches:
        for offset in range(0, len(batch), _STRINGS_PER_SORT):
            chunk = pa.concat_batches(
                [*pending, batch.slice(offset, _STRINGS_PER_SORT)]
            )
            minimisers = chunk["minimiser"].to_numpy()
            split_index = np.searchsorted(minimisers, minimisers[-1])
            if len(chunk) - split_index >= _STRINGS_PER_SORT:
                oversized_buckets.append(minimisers[-1])
                split_index = len(chunk)
            yield add_partial_flag(chunk[:split_index])
            pending = [chunk[split_index:]]
    yield from map(add_partial_flag, pending)


def _filter_duplicate_candidates(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Drop super-k-mers alone in a complete bucket, and extra copies from duplicate input rows."""
    _, bucket_sizes = _find_runs(mark_run_starts(chunk["minimiser"].to_numpy()))
    chunk = chunk.filter(
        pc.or_(chunk["partial"], pa.array(np.repeat(bucket_sizes > 1, bucket_sizes)))
    )
    dedup_keys = [
        chunk["doc_id"].fill_null(_MAX_ID),
        chunk["text_hash"],
        chunk["start"],
    ]
    return chunk.take(
        np.unique(np.column_stack(dedup_keys), axis=0, return_index=True)[1]
    )


def _build_compression_dictionary(sample: DataFrame) -> bytes:
    """Train a shared zstd dictionary, since super-k-mers are too short to compress well alone."""
    snippets = sample.select(
        explode(regexp_extract_all("text", lit(_DICTIONARY_SAMPLE_PATTERN), 0))
    )
    examples = [
        snippet.encode() for (snippet,) in snippets.take(_DICTIONARY_SAMPLE_COUNT)
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, examples, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:  # Not enough training data.
        return b""


def _hash_phrases(words: Tokens, window_words: int) -> np.ndarray:
    """Return a non-negative hash of the phrase starting at each word."""
    return (
        compute_rolling_hashes(words.hashes(), min(_PHRASE_WORDS, window_words))
        & ~_SIGN_BIT
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a boolean mask of run starts."""
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def _join_word_ranges(
    words: Tokens, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Return the words in each range as space-separated UTF-8 bytes."""
    padded_words = pa.array(words.vocabulary + " ", pa.large_string()).take(words.codes)
    byte_offsets = offsets(pc.binary_length(padded_words).to_numpy())
    buffer = padded_words.buffers()[2].to_pybytes()
    return [
        buffer[start : end - 1]
        for start, end in zip(
            byte_offsets[starts].tolist(), byte_offsets[ends].tolist()
        )
    ]
