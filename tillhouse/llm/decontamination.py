"""Detect benchmark contamination in a corpus, including copies with altered numbers, names or units.

Each text is converted to a template by replacing these tokens with typed placeholders (slots).
Token windows from documents and benchmark items are hash-joined in both template and literal form.
A match counts only if its slot values map consistently: values that are equal in the item must be
equal in the document, and values that differ in the item must differ in the document.

A size-bounded Bloom filter removes most non-matching windows before the join, so only a small
fraction of the corpus is shuffled. The filter has no false negatives.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    least,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.folders import materialize
from tillhouse.llm.batches import (
    Tokens,
    flat_map_texts,
    hash_strings,
    offsets,
    concat_ranges,
    compute_rolling_hashes,
)
from tillhouse.llm.corpus import doc_key, row_struct
from tillhouse.operators.skew import join_skewed_lookup

_TOKEN_PATTERN = re.compile(r"\d+(?:[.,:/]\d+)*|[^\W\d_]+|[$€£¥%°]")

# English number words, common units and currencies, and sentence-initial words that are not names.
_NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice""".split()
)
_UNITS = frozenset(
    """$ € £ ¥ % ° percent dollar euro pound yen cent usd eur gbp
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile mph kph
    mg g kg milligram gram kilogram ton tonne ounce oz lb
    ml l milliliter millilitre liter litre cup pint quart gallon
    second sec minute min hour hr day week month year degree celsius fahrenheit kelvin""".split()
)
_SENTENCE_OPENERS = frozenset(
    """a after all an and are as at before but by can did do does each every find for from given he
    her his how i if in is it its of on she so suppose that the their then there these they this to
    was we what when where which while who why with you
    das der die ein eine und wie el la las los un una que le les une et de""".split()
)

_WINDOW_DDL = (
    "hash long, start int, n_tokens int, values array<long>, slots array<boolean>"
)
_FILTER_BITS_PER_WINDOW = 256
_MOST_FILTER_BITS = 2**28


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding whether a document leaks a benchmark item.

    A match is `window` consecutive tokens, or the whole item if it is shorter. Together, matches
    must cover at least `min_tokens` tokens or a `min_share` fraction of the item. Items shorter than
    `min_item_tokens` are too short to be evidence and never match. Since values can be equal by
    chance, up to a `max_conflicts` fraction of a match's slots may map inconsistently.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    min_item_tokens: int = 5
    max_conflicts: float = 0.2


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the `leaks` from `benchmark` for each row.

    Each leak holds the `item_id`, the number of `matched_tokens` in the item, and the number of
    `changed_slots` among them. Matching ignores case, punctuation and whitespace. Null and empty
    texts on either side never match. Duplicate documents get the same result, duplicate items are
    counted once, and null ids are treated like any other id.
    """
    leak = struct("item_id", "matched_tokens", "changed_slots")
    leaks_by_doc = _compute_leaks(docs, benchmark, rules).groupBy("doc")
    doc_leaks = leaks_by_doc.agg(sort_array(collect_set(leak)).alias("leaks"))
    return (
        docs.select(doc_key())
        .join(doc_leaks, "doc", "left")
        .select(
            "doc.doc_id",
            col("leaks").isNotNull().alias("contaminated"),
            coalesce("leaks", array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, preserving all columns."""
    contaminated_keys = materialize(
        _compute_leaks(docs, benchmark, rules).select("doc").distinct()
    )
    return (
        docs.select(row_struct(), doc_key())
        .join(contaminated_keys, "doc", "anti")
        .select("row.*")
    )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    token = col("token")
    aligned_tokens = _join_matching_windows(docs, benchmark, rules).select(
        "doc",
        "item_id",
        "n_tokens",
        "start",
        (col("doc_start") - col("start")).alias("shift"),
        posexplode(arrays_zip("slots", "values", "doc_values")).alias("step", "token"),
    )
    item_position = col("start") + col("step")

    def count_distinct_in_slots(value):
        return size(collect_set(when(token.slots, value)))

    # A one-to-one mapping has as many distinct value pairs as distinct values on each side.
    conflicts = count_distinct_in_slots(token) - least(
        count_distinct_in_slots(token["values"]),
        count_distinct_in_slots(token.doc_values),
    )
    alignments = aligned_tokens.groupBy("doc", "item_id", "n_tokens", "shift").agg(
        collect_set(item_position).alias("matched"),
        collect_set(when(token["values"] != token.doc_values, item_position)).alias(
            "changed"
        ),
        (
            conflicts <= rules.max_conflicts * count_distinct_in_slots(item_position)
        ).alias("consistent"),
    )

    def count_distinct_positions(positions_col: str):
        return size(array_distinct(flatten(collect_set(positions_col))))

    matched_tokens = col("matched_tokens")
    return (
        alignments.filter("consistent")
        .groupBy("doc", "item_id", "n_tokens")
        .agg(
            count_distinct_positions("matched").alias("matched_tokens"),
            count_distinct_positions("changed").alias("changed_slots"),
        )
        .filter(
            (matched_tokens >= rules.min_tokens)
            | (matched_tokens >= rules.min_share * col("n_tokens"))
        )
    )


def _join_matching_windows(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Join document windows to benchmark item windows on their hash."""

    def extract_item_windows(texts: pa.Array) -> list:
        def is_max_width(
            width: int, _: np.ndarray, text_lengths: np.ndarray
        ) -> np.ndarray:
            return np.minimum(text_lengths, rules.window) == width

        min_width = min(rules.min_item_tokens, rules.window)
        return _extract_windows(texts, range(min_width, rules.window + 1), is_max_width)

    items = benchmark.select("item_id", "text").distinct()
    item_windows = materialize(flat_map_texts(items, extract_item_windows, _WINDOW_DDL))
    n_windows, widths = item_windows.agg(
        count("*"), collect_set(size("values"))
    ).first()
    bloom_filter = _BloomFilter.of(item_windows, n_windows)

    def extract_doc_windows(texts: pa.Array) -> list:
        return _extract_windows(
            texts,
            widths or [rules.window],
            lambda _, hashes, __: bloom_filter.has(hashes),
        )

    doc_windows = materialize(
        flat_map_texts(
            docs.select(doc_key(), "text"), extract_doc_windows, _WINDOW_DDL
        ).select(
            "doc",
            "hash",
            col("start").alias("doc_start"),
            col("values").alias("doc_values"),
        )
    )
    return join_skewed_lookup(doc_windows, item_windows, ["hash"], "doc")


def _extract_windows(
    texts: pa.Array, widths: Sequence[int], keep: Callable[..., np.ndarray]
) -> list:
    """Return the windows selected by `keep(width, hashes, text_lengths)` as `_WINDOW_DDL` columns.

    Every window gets a literal hash, which catches copies whose casing prevents name detection.
    Windows with slots also get a template hash, unless more than half of their tokens are slots,
    since such a template would match any list.
    """
    tokens = Tokens.words(texts).refined(
        lambda word: _TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", word))
    )
    literal_hashes = hash_strings(map(str.casefold, tokens.vocabulary))[tokens.codes]
    template_hashes = hash_strings(map(_normalize_token, tokens.vocabulary))[
        tokens.codes
    ]
    is_slot = literal_hashes != template_hashes
    slot_prefix_sums = offsets(is_slot)

    selected_windows = []
    for width in widths:
        text_indices, starts = tokens.windows(width)
        text_lengths = tokens.lengths[text_indices]
        for token_hashes, min_slots, max_slots in (
            (literal_hashes, 0, width),
            (template_hashes, 1, width // 2),
        ):
            hashes = compute_rolling_hashes(token_hashes, width)[starts]
            indices = np.flatnonzero(keep(width, hashes, text_lengths))
            slot_counts = (
                slot_prefix_sums[starts[indices] + width]
                - slot_prefix_sums[starts[indices]]
            )
            indices = indices[(min_slots <= slot_counts) & (slot_counts <= max_slots)]
            selected_windows.append(
                [
                    text_indices[indices],
                    hashes[indices],
                    starts[indices],
                    np.full(len(indices), width),
                ]
            )

    text_indices, hashes, starts, sizes = np.concatenate(selected_windows, axis=1)
    window_offsets = offsets(sizes)
    token_indices = concat_ranges(starts, sizes)
    list_columns = [
        pa.ListArray.from_arrays(window_offsets, values[token_indices])
        for values in (literal_hashes, is_slot)
    ]
    return [
        text_indices,
        hashes,
        starts - tokens.bounds[text_indices],
        tokens.lengths[text_indices],
        *list_columns,
    ]


def _normalize_token(token: str) -> str:
    word = token.casefold()
    if token[0].isdigit() or word in _NUMBER_WORDS:
        return "<number>"
    if word in _UNITS or word.removesuffix("s") in _UNITS:
        return "<unit>"
    if token[0].isupper() and not token.isupper() and word not in _SENTENCE_OPENERS:
        return "<name>"
    return word


@dataclass(frozen=True)
class _BloomFilter:
    """Bloom filter stored in 64-bit blocks. Each hash sets two bits, one per 32-bit half."""

    blocks: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, n_rows: int) -> _BloomFilter:
        n_bits = min(_FILTER_BITS_PER_WINDOW << n_rows.bit_length(), _MOST_FILTER_BITS)
        hash_halves = array("hash", shiftright("hash", 32))
        bit_index = col("half").bitwiseAND(n_bits - 1)
        nonzero_blocks = (
            rows.select(explode(hash_halves).alias("half"))
            .groupBy(shiftright(bit_index, 6).alias("block"))
            .agg(expr("bit_or(shiftleft(1L, int(half & 63)))").alias("bits"))
            .toArrow()
        )
        blocks = np.zeros(n_bits // 64, np.int64)
        blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
        return cls(blocks)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        def is_bit_set(hash_half: np.ndarray) -> np.ndarray:
            return (
                self.blocks[(hash_half >> 6) & (len(self.blocks) - 1)]
                >> (hash_half & 63)
                & 1
                == 1
            )

        might_contain = is_bit_set(hashes >> 32)
        might_contain[might_contain] = is_bit_set(hashes[might_contain])
        return might_contain
