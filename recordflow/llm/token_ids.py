"""Tokenize documents and split the token ids into pieces that fit the training sequence length."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from recordflow.llm.chunks import (
    ChunkCache,
    Chunks,
    get_bytes_and_offsets,
    find_boundary_punctuation,
)
from recordflow.llm.documents import select_texts
from recordflow.llm.tasks import Columns, map_texts
from recordflow.llm.words import list_offsets, parent_indices, element_positions

ID_TYPE = np.dtype("<u4")
"""Encoding of token ids in binary columns: little-endian uint32."""


class Encoder:
    """Encodes text with the tokenizers library, caching token ids per distinct word where it is safe to do so."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._cuts = _find_safe_delimiters(json.loads(self._definition))
        self._memo = ChunkCache(pa.large_binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        chunks = Chunks.of(texts, *self._cuts)
        encoded = self._memo.values(chunks.distinct, self._encode_chunks)
        id_bytes, offsets = get_bytes_and_offsets(encoded.take(chunks.codes))
        return (
            id_bytes.view(ID_TYPE),
            np.diff(offsets[chunks.bounds]) // ID_TYPE.itemsize,
        )

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return [pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings]


def _find_safe_delimiters(config: dict) -> tuple[bytes, bytes]:
    """Return the separators and punctuation that mark a word boundary regardless of context.

    Both are empty unless the tokenizer uses the byte-level split pattern.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", ())
    can_split = (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            char.isspace() for token in added_tokens for char in token["content"]
        )
    )
    return (
        (b" \n", find_boundary_punctuation(token["content"] for token in added_tokens))
        if can_split
        else (b"", b"")
    )


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents with more than `max_length` ids are split, and every piece after the first is full length. `start`
    is the piece's token offset in the document; `ids` is binary, encoded as `ID_TYPE`. Null or empty text produces one
    piece containing only `end_id`. Duplicate rows and rows with a null id are also encoded. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    broadcast_encoder = docs_df.sparkSession.sparkContext.broadcast(
        Encoder(tokenizer_file)
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, counts = broadcast_encoder.value.encode(batch["text"])
        ids_with_eos = np.insert(ids, np.cumsum(counts), end_id)
        num_full_pieces, remainder = np.divmod(counts, max_length)
        doc_idx = parent_indices(num_full_pieces + 1)
        piece_idx = element_positions(num_full_pieces + 1)
        first_length = remainder[doc_idx] + 1
        length = np.where(piece_idx == 0, first_length, max_length)
        start = first_length + piece_idx * max_length - length
        buffers = [
            None,
            pa.py_buffer(list_offsets(length) * ID_TYPE.itemsize),
            pa.py_buffer(ids_with_eos),
        ]
        piece_token_ids = pa.Array.from_buffers(
            pa.large_binary(), len(piece_idx), buffers
        )
        return batch["doc_id"].take(doc_idx), piece_idx, start, length, piece_token_ids

    return map_texts(
        select_texts(docs_df),
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )
