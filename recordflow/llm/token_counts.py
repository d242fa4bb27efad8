"""Count SentencePiece BPE tokens without materializing them."""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from recordflow.llm.chunks import ChunkCache, Chunks, find_boundary_punctuation
from recordflow.llm.documents import select_texts
from recordflow.llm.tasks import Columns, map_texts
from recordflow.llm.words import list_offsets

_SPACE_MARKER = "▁"
# Detects any normalization other than replacing spaces with the space marker and prepending one.
_NORMALIZATION_PROBE = " A  ﬁ\u00a0e\u0301\t\n "


class MergeCounter:
    """Counts tokens as the number of initial symbols minus the number of BPE merges.

    Supports only BPE models with byte fallback and no text normalization. Other models raise `ValueError`.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        # Equal scores share a rank, so ties are broken by merging the leftmost pair first.
        ranks = np.unique(-np.array(model.get_score(ids)), return_inverse=True)[1] + 1
        self._ranks: dict[str, int] = dict(zip(model.id_to_piece(ids), ranks.tolist()))
        self._alphabet = frozenset(piece for piece in self._ranks if len(piece) == 1)
        self._separators = bytes(
            ord(char)
            for char in " \n"
            if not self._is_crossed(char.replace(" ", _SPACE_MARKER))
        )
        self._marks = find_boundary_punctuation(self._ranks)
        self._memo = ChunkCache(pa.int64())

        vocab_text = "".join(self._ranks)
        probes = [_NORMALIZATION_PROBE, vocab_text[:5_000], "\U0010fffd\U0010fffc"]
        if (
            model.normalize(_NORMALIZATION_PROBE)
            != _SPACE_MARKER + _NORMALIZATION_PROBE.replace(" ", _SPACE_MARKER)
            or not self._alphabet.issuperset(vocab_text)
            or self.count_texts(pa.array(probes)).tolist()
            != [len(model.encode(probe)) for probe in probes]
        ):
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback and without normalization"
            )

    def _is_crossed(self, separator: str) -> bool:
        return any(
            map(re.compile(f"[^{_SPACE_MARKER}]{separator}").search, self._ranks)
        )

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        chunks = Chunks.of(prefixed_texts, self._separators, self._marks)
        counts = self._memo.values(
            chunks.distinct, lambda uncached: list(map(self._count_chunk, uncached))
        ).to_numpy()
        return np.diff(list_offsets(counts[chunks.codes])[chunks.bounds])

    def _count_chunk(self, chunk: str) -> int:
        text = chunk.replace(" ", _SPACE_MARKER)
        return self._initial_symbols(text) - self._merges(text)

    def _initial_symbols(self, text: str) -> int:
        """Count symbols before merging: one per character, or one per byte for out-of-vocabulary characters."""
        if self._alphabet.issuperset(text):
            return len(text)
        return sum(1 if char in self._alphabet else len(char.encode()) for char in text)

    def _merges(self, text: str) -> int:
        """Count BPE merges in O(n log n) by merging the lowest-ranked adjacent pair until none remain.

        Symbols are identified by start offset and form a doubly linked list through `next_pos` and `prev_pos`. A heap
        entry is (rank, start, end), and is stale unless its span still consists of exactly two symbols.
        """
        size, get_rank = len(text), self._ranks.get
        heap = [
            (rank, left, left + 2)
            for left in range(size - 1)
            if (rank := get_rank(text[left : left + 2]))
        ]
        heapify(heap)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        num_merges = 0
        while heap:
            _, left, end = heappop(heap)
            right = next_pos[left]
            if next_pos[right] != end:
                continue
            next_pos[left], next_pos[right], prev_pos[end] = end, size, left
            num_merges += 1
            if left and (rank := get_rank(text[prev_pos[left] : end])):
                heappush(heap, (rank, prev_pos[left], end))
            if end < size and (rank := get_rank(text[left : next_pos[end]])):
                heappush(heap, (rank, left, next_pos[end]))
        return num_merges


def count_tokens(docs_df: DataFrame, model_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for every row, in a single pass without a shuffle.

    Counts match the sentencepiece library on the full text, excluding BOS and EOS tokens. Null or empty text has zero
    bytes and tokens. Null ids and duplicate rows are preserved, and other columns are ignored.
    `model_file` is read on the driver; only the vocabulary is broadcast.
    """
    broadcast_counter = docs_df.sparkSession.sparkContext.broadcast(
        MergeCounter(model_file)
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            broadcast_counter.value.count_texts(batch["text"]),
        )

    return map_texts(
        select_texts(docs_df), count_batch, "doc_id long, n_bytes long, n_tokens long"
    )
