"""Token counting for SentencePiece byte-pair encoding (BPE) models, using vectorized merges.

Texts are split into pre-tokens at boundaries that no vocabulary piece spans. The distinct
pre-tokens of a batch are stored in one ragged array of symbols. Each iteration merges the
best-ranked adjacent pair in every pre-token at once; the remaining symbols are the tokens.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import map_texts, offsets
from tillhouse.llm.corpus import null_to_empty

_SPACE_MARKER = "▁"
_NO_MERGE = 2**30
_FIRST_CODE_POINTS_BY_UTF8_LENGTH = [0, 0x80, 0x800, 0x10000]
# Vectorized merging takes one iteration per symbol, so it is quadratic in the pre-token length.
_MAX_VECTORIZED_LENGTH = 1024
_VALIDATION_TEXT = (
    "  Ｔokenizers   differ,\tso try ﬁrst: <s> 3.14 naïve 語 \U0001f9ee\n unbelievably "
)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes` (UTF-8) and `n_tokens`, excluding BOS and EOS tokens.

    Strings such as `<s>` are treated as plain text. Null and empty texts have zero bytes and
    tokens, long texts are not truncated, and rows are counted independently, regardless of id.
    No shuffle is required, and only the driver needs the model file.
    """
    vocabulary = PieceVocabulary.load(model_path)
    docs_with_size = docs.select(
        "doc_id", octet_length(null_to_empty()).cast("long").alias("n_bytes"), "text"
    )
    return map_texts(
        docs_with_size, lambda texts: [vocabulary.count(texts)], "n_tokens long"
    )


@dataclass(frozen=True)
class PieceVocabulary:
    """The merge rules of a BPE model. Symbol ids cover single characters first, then longer pieces.

    `ranks` and `results` are aligned with `merges`, plus a final sentinel for unmergeable pairs.
    `neighbours` holds the character pairs that are adjacent in at least one piece.
    """

    characters: pd.Index
    neighbours: pd.Index
    merges: pd.Index
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> PieceVocabulary:
        """Load a BPE model, which must use byte fallback and no text normalisation."""
        model = SentencePieceProcessor(model_file=model_path)
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): model.get_score(
                piece_id
            )
            for piece_id in range(model.vocab_size())
            if not (
                model.is_byte(piece_id)
                or model.is_control(piece_id)
                or model.is_unknown(piece_id)
            )
        }
        symbol_ids = {piece: i for i, piece in enumerate(sorted(scores, key=len))}
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted({*scores.values()})[::-1])
        }
        merges = {
            _pack_pair(symbol_ids[piece[:split]], symbol_ids[piece[split:]]): piece
            for piece in symbol_ids
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        vocabulary = cls(
            pd.Index([ord(piece) for piece in symbol_ids if len(piece) == 1]),
            pd.Index(
                sorted(
                    {
                        _pack_pair(*pair)
                        for piece in symbol_ids
                        for pair in pairwise(map(ord, piece))
                    }
                )
            ),
            pd.Index(list(merges)),
            np.array(
                [
                    *(rank_by_score[scores[piece]] for piece in merges.values()),
                    _NO_MERGE,
                ]
            ),
            np.array([*(symbol_ids[piece] for piece in merges.values()), -1]),
        )
        if vocabulary.count(pa.array([_VALIDATION_TEXT]))[0] != len(
            model.encode(_VALIDATION_TEXT)
        ):
            raise ValueError(
                f"{model_path} is not a plain byte-pair model with byte fallback"
            )
        return vocabulary

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words, text_offsets = _split_words_with_spaces(texts)
        encoded = words.dictionary_encode()
        counts = self._count_words(encoded.dictionary)[encoded.indices.to_numpy()]
        return np.diff(offsets(counts)[text_offsets])

    def _count_words(self, words: pa.Array) -> np.ndarray:
        joined = "".join(words.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
        word_offsets = offsets(pc.utf8_length(words).to_numpy())
        is_start = np.ones(len(code_points), bool)
        is_start[1:] = (
            self.neighbours.get_indexer(_pack_pair(code_points[:-1], code_points[1:]))
            < 0
        )
        is_start[word_offsets[:-1]] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(code_points))

        symbols = self.characters.get_indexer(code_points)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        token_counts = np.zeros(len(code_points), np.int64)
        token_counts[starts[is_short]] = self._merge_in_step(
            symbols[is_short.repeat(lengths)], lengths[is_short]
        )
        if not is_short.all():
            rules = dict(
                zip(self.merges, zip(self.ranks.tolist(), self.results.tolist()))
            )
            for start, length in zip(starts[~is_short], lengths[~is_short]):
                token_counts[start] = _merge_by_heap(
                    symbols[start : start + length], rules
                )
        is_unknown = symbols < 0
        token_counts[is_unknown] = np.digitize(
            code_points[is_unknown], _FIRST_CODE_POINTS_BY_UTF8_LENGTH
        )
        return np.diff(offsets(token_counts)[word_offsets])

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's length after all merges. Rank ties go to the leftmost pair."""
        merged_lengths = lengths.copy()
        active = np.arange(len(lengths))
        while len(active):
            bounds = offsets(merged_lengths[active])
            rule_ids = self.merges.get_indexer(
                _pack_pair(symbols, np.roll(symbols, -1))
            )
            rule_ids[bounds[1:] - 1] = -1
            sort_keys = _pack_pair(self.ranks[rule_ids], np.arange(len(symbols)))
            best_ranks, positions = np.divmod(
                np.minimum.reduceat(sort_keys, bounds[:-1]), 2**32
            )
            can_merge = best_ranks < _NO_MERGE
            positions = positions[can_merge]

            symbols[positions] = self.results[rule_ids[positions]]
            keep_mask = can_merge.repeat(merged_lengths[active])
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            active = active[can_merge]
            merged_lengths[active] -= 1
        return merged_lengths


def _merge_by_heap(sequence: np.ndarray, rules: dict[int, tuple[int, int]]) -> int:
    """Count one long sequence's tokens in O(n log n), with the merge order of `_merge_in_step`."""
    symbols = [*sequence.tolist(), -1]
    prev_pos = list(range(-1, len(sequence)))
    next_pos = list(range(1, len(symbols))) + [0]

    def get_rule(pos: int) -> tuple[int, int] | None:
        return rules.get(_pack_pair(symbols[pos], symbols[next_pos[pos]]))

    heap = [(rule[0], i, rule) for i in range(len(sequence)) if (rule := get_rule(i))]
    heapq.heapify(heap)
    merged_length = len(sequence)
    while heap:
        _, pos, rule = heapq.heappop(heap)
        if rule != get_rule(pos):
            continue
        right_pos = next_pos[pos]
        symbols[pos], symbols[right_pos] = rule[1], -1
        next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
        merged_length -= 1
        for neighbour in (prev_pos[pos], pos):
            if rule := get_rule(neighbour):
                heapq.heappush(heap, (rule[0], neighbour, rule))
    return merged_length


def _pack_pair(left, right):
    """Pack two integers, or two integer arrays, into a single key that sorts by `left` first."""
    return left * 2**32 + right


def _split_words_with_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading spaces, and each text's offset into that array.

    Prepends a space to every non-empty text to match SentencePiece.
    """
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    prefixed = pc.binary_join_element_wise(
        prefix, pc.replace_substring(texts, _SPACE_MARKER, " "), ""
    )
    text_offsets = offsets(pc.binary_length(prefixed).to_numpy())
    data_buffer = prefixed.buffers()[2]
    is_space = np.frombuffer(data_buffer, np.uint8, text_offsets[-1]) == ord(" ")
    is_start = np.zeros(len(is_space) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_start)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return words, np.searchsorted(word_offsets, text_offsets)
