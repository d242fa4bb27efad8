"""Split texts at safe token boundaries so that each distinct chunk is tokenized once and cached."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode whitespace, plus the block character that represents a space in SentencePiece vocabularies.
_WHITESPACE_CHARS = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u180e\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f▁\u3000"
)
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_MAX_CACHED_CHUNK_LENGTH = 48
_CHUNKS_PER_CALL = 2_048


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _build_utf8_suffix_table(characters: str) -> np.ndarray:
    """Build a lookup table of the UTF-8 byte pairs that can end one of `characters`."""
    suffix_table = np.zeros((256, 256), bool)
    for *leading, last in map(str.encode, characters):
        suffix_table[leading[-1] if leading else slice(None), last] = True
    return suffix_table


_ENDS_BLANK = _build_utf8_suffix_table(_WHITESPACE_CHARS)
_ENDS_LETTER = _build_utf8_suffix_table(_LETTERS)


def find_boundary_punctuation(tokens: Iterable[str]) -> bytes:
    """Return the ASCII punctuation characters that never follow a letter within a token."""
    chars_after_letter = set(re.findall(f"(?<=[{_LETTERS}]).", "\n".join(tokens)))
    return "".join(
        char for char in punctuation if char not in chars_after_letter
    ).encode()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and their start offsets, followed by the final end offset."""
    binary = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Chunks(NamedTuple):
    """Dictionary-encoded chunks. Text `i` concatenates the `distinct` chunks at `codes[bounds[i]:bounds[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes, marks: bytes) -> Chunks:
        """Split before ASCII `separators` not preceded by whitespace and ASCII `marks` preceded by a Latin letter."""
        data, offsets = get_bytes_and_offsets(texts)
        is_separator, is_mark = (
            np.isin(np.arange(256), list(chars)) for chars in (separators, marks)
        )
        candidates = np.flatnonzero((is_separator | is_mark)[data])
        preceding = data.take(candidates - 2, mode="clip"), data.take(
            candidates - 1, mode="clip"
        )
        is_safe = np.where(
            is_mark[data[candidates]], _ENDS_LETTER[preceding], ~_ENDS_BLANK[preceding]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates[is_safe]] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )


class ChunkCache:
    """LRU cache of results for up to `size` short chunks, stored in two compact Arrow arrays."""

    def __init__(self, value_type: pa.DataType, size: int = 750_000):
        self._size = size
        self._chunks = pa.array([], pa.large_string())
        self._values = pa.array([], value_type)

    def values(
        self, chunks: pa.Array, compute: Callable[[list[str]], list]
    ) -> pa.Array:
        """Return the result for each of the distinct `chunks`, calling `compute` on cache misses."""
        indices = pc.index_in(self._chunks, chunks)
        is_used = indices.is_valid()
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(chunks)), hits)
        batches = (
            chunks.take(misses[i:][:_CHUNKS_PER_CALL])
            for i in range(0, len(misses), _CHUNKS_PER_CALL)
        )
        computed = (
            pa.array(compute(batch.to_numpy(False).tolist()), self._values.type)
            for batch in batches
        )
        order = np.argsort(np.concatenate([hits, misses]))
        values = pa.concat_arrays([self._values.filter(is_used), *computed]).take(order)

        is_short = pc.less_equal(pc.binary_length(chunks), _MAX_CACHED_CHUNK_LENGTH)
        is_unused = pc.invert(is_used)
        self._chunks = pa.concat_arrays(
            [chunks.filter(is_short), self._chunks.filter(is_unused)]
        )[: self._size]
        self._values = pa.concat_arrays(
            [values.filter(is_short), self._values.filter(is_unused)]
        )[: self._size]
        return values
