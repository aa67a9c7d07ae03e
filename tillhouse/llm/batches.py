"""Vectorized processing of text batches within a task, using flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Per-token arrays are about 20 times the size of their text, so slicing bounds a task's memory.
_SLICE_BYTES = 2 * 2**20
_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace `text` with the `output_ddl` columns that `func` returns for an array of texts."""
    return flat_map_texts(
        df, lambda texts: (np.arange(len(texts)), *func(texts)), output_ddl
    )


def flat_map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Map each `text` to zero or more rows, passing the other input columns through.

    `func` receives a few megabytes of whole texts at a time, with nulls replaced by empty strings.
    It returns each output row's source text index, followed by one array per `output_ddl` column.
    """
    new_fields = StructType.fromDDL(output_ddl)
    schema = StructType([*df.drop("text").schema, *new_fields])
    names = schema.names
    types = to_arrow_schema(new_fields).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                indices, *values = func(chunk["text"].cast(pa.string()).fill_null(""))
                passthrough = [
                    chunk[c].take(indices) for c in chunk.schema.names if c != "text"
                ]
                yield pa.record_batch(
                    [*passthrough, *map(pa.array, values, types)], names
                )

    return df.mapInArrow(process_batches, schema)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = (
        pc.binary_length(batch["text"].cast(pa.large_string())).fill_null(0).to_numpy()
    )
    slice_starts = np.flatnonzero(mark_run_starts(np.cumsum(sizes) // _SLICE_BYTES))
    return (batch[start:end] for start, end in pairwise([*slice_starts, len(batch)]))


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens. Text `i` has `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> Tokens:
        """Tokenize texts on ASCII whitespace."""
        return cls._from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def _from_lists(cls, token_lists: pa.ListArray) -> Tokens:
        non_empty = pc.binary_length(token_lists.values).to_numpy() > 0
        encoded = token_lists.values.dictionary_encode()
        return cls(
            encoded.indices.to_numpy()[non_empty],
            offsets(non_empty)[token_lists.offsets.to_numpy()],
            encoded.dictionary.to_numpy(zero_copy_only=False),
        )

    def refined(self, split: Callable[[str], list[str]]) -> Tokens:
        """Split each token into subtokens. `split` is called once per distinct token."""
        parts = self._from_lists(
            pa.array([*map(split, self.vocabulary)], pa.list_(pa.string()))
        )
        counts = parts.lengths[self.codes]
        codes = parts.codes[concat_ranges(parts.bounds[self.codes], counts)]
        return Tokens(codes, offsets(counts)[self.bounds], parts.vocabulary)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the source text index of each token."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first token index of each `width`-gram within a single text."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, map(str.encode, strings))
    return np.fromiter(digests, np.uint64).view(np.int64)


def compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of every full sliding window `hashes[i:i + width]`."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    return window_hashes


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def lookup_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `keys`, or -1 if it is not found."""
    return pc.index_in(values, pa.array(keys)).fill_null(-1).to_numpy()
