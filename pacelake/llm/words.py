"""Split texts into words that a byte-level BPE tokenizer encodes independently, so each is encoded only once."""

import string
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pre-tokenization regex for byte-level BPE. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits for the per-worker word cache, which uses about 110 MB when full.
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_BYTES = 32

# Translation tables mapping each byte to 0 or 1. 0xC2 and 0xE1-0xE3 are the UTF-8 lead bytes of non-ASCII whitespace.
_IS_LETTER = bytes(byte in string.ascii_letters.encode() for byte in range(256))
_IS_NON_SPACE_START = bytes(
    byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)


def split_words(
    texts: pa.BinaryArray, special_tokens: Sequence[str] = ()
) -> pa.ListArray:
    """Split each UTF-8 text into words, only at positions where `SPLIT_PATTERN` is guaranteed to split too.

    Splits occur between an ASCII letter and a following ASCII non-letter, and before a space that is not followed by
    whitespace. Texts containing any of the `special_tokens` are not split.
    """
    lengths = pc.binary_length(texts).to_numpy()
    ends = lengths.cumsum()
    joined = b"".join(texts.to_numpy(zero_copy_only=False))
    data = np.frombuffer(joined, np.uint8)
    is_letter = np.frombuffer(joined.translate(_IS_LETTER), bool)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (is_letter[:-1] > is_letter[1:]) & (data[1:] < 128)
    is_start[:-2] |= (data[:-1] == ord(" ")) & np.frombuffer(
        joined.translate(_IS_NON_SPACE_START), bool
    )[1:]
    # Don't split at the last byte of a text, since the lookahead byte belongs to the next text.
    is_start[ends - 1] = False
    for token in special_tokens:
        for text_index in pc.indices_nonzero(
            pc.match_substring(texts, token)
        ).to_pylist():
            is_start[ends[text_index] - lengths[text_index] : ends[text_index]] = False
    is_start[0] = is_start[ends] = True
    offsets = np.flatnonzero(is_start).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return pa.ListArray.from_arrays(np.append(0, offsets.searchsorted(ends)), words)


class CachedWordMapper:
    """Applies a batch function to the words of each text, caching the results across calls."""

    def __init__(
        self,
        batch_fn: Callable[[list[bytes]], Iterable],
        kind: pa.DataType,
        special_tokens: Sequence[str] = (),
    ):
        self._function = batch_fn
        self._kind = kind
        self._specials = special_tokens
        self._known = {}

    def __call__(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return one list of results per text, in word order."""
        words = split_words(texts, self._specials)
        encoded = words.values.dictionary_encode()
        results = pa.array(
            map(self._known.get, encoded.dictionary.to_numpy(zero_copy_only=False)),
            self._kind,
        )
        misses = (
            encoded.dictionary.filter(results.is_null())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        computed = list(self._function(misses))
        results = pc.replace_with_mask(
            results, results.is_null(), pa.array(computed, self._kind)
        )
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        for _ in range(
            min(len(self._known) + len(computed) - _MAX_CACHED_WORDS, len(self._known))
        ):
            self._known.popitem()
        self._known.update(
            pair
            for pair in zip(misses, computed, strict=True)
            if len(pair[0]) <= _MAX_CACHED_WORD_BYTES
        )
        return pa.ListArray.from_arrays(words.offsets, results.take(encoded.indices))


def concat_token_ids(packed_ids: pa.ListArray) -> pa.ListArray:
    """Concatenate per-word token ids, packed as native 32-bit integers, into one list per text."""
    joined = pc.binary_join(packed_ids, b"")
    offsets = np.append(0, pc.binary_length(joined).to_numpy().cumsum() // 4)
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(joined.buffers()[2], np.int32, offsets[-1])
    )
