"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol `i` of a block belongs to lane `i % n_lanes`. Each lane has a 64-bit state, and all lanes share one stream of
32-bit words, so a single vectorized operation encodes or decodes one symbol per lane.
"""

import zlib
from functools import cached_property

import numpy as np

MAX_LANES = 2048
# Each lane adds 8 bytes of overhead, so short blocks get only one lane per this many symbols.
_SYMBOLS_PER_LANE = 256
# States stay in [_MIN_STATE, 2**64) between symbols, so renormalization reads or writes at most one word per symbol.
_MIN_STATE = 1 << 32


class CorruptDataError(ValueError):
    """Raised when stored bytes don't decode to the original data."""


class FrequencyTable:
    """Symbol frequencies that sum to 2**precision. Symbols are zero-based; those with frequency 0 can't be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = self.frequencies.cumsum() - self.frequencies
        self.precision = int(self.frequencies.sum()).bit_length() - 1

    @classmethod
    def fit(cls, counts: np.ndarray) -> "FrequencyTable":
        """Reserve one slot per observed symbol and allocate the remaining slots in proportion to `counts`."""
        n_observed = np.count_nonzero(counts)
        free_slots = (32 << int(n_observed).bit_length()) - n_observed
        return cls(
            np.diff(counts.cumsum() * free_slots // counts.sum(), prepend=0)
            + (counts > 0)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        return cls(np.frombuffer(zlib.decompress(data), "<u4"))

    def to_bytes(self) -> bytes:
        return zlib.compress(self.frequencies.astype("<u4").tobytes())

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode `symbols` as an independently decodable block: a checkpoint of lane states, then the word stream."""
        n_lanes = _lane_count(len(symbols))
        states = np.full(n_lanes, _MIN_STATE, np.uint64)
        words = []
        # rANS is last-in, first-out, so encode in reverse to let decoding run forwards.
        for start in reversed(range(0, len(symbols), n_lanes)):
            symbol = symbols[start : start + n_lanes].astype(np.intp)
            state = states[: len(symbol)]
            frequency = self.frequencies.take(symbol)
            overflow = np.flatnonzero(state >> (64 - self.precision) >= frequency)
            words.append(state[overflow].astype("<u4"))
            state[overflow] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self.precision) + remainder + self.starts.take(symbol)
            )
        return b"".join([states.astype("<u8"), *reversed(words)])

    def decode(self, block: bytes, length: int) -> np.ndarray:
        """Decode a block containing `length` symbols."""
        n_lanes = _lane_count(length)
        states = np.frombuffer(block, "<u8", n_lanes).copy()
        words = np.frombuffer(block, "<u4", offset=8 * n_lanes)
        symbols = np.empty(length, "<u4")
        for start in range(0, length, n_lanes):
            state = states[: length - start]
            slot = state & ((1 << self.precision) - 1)
            symbols[start : start + n_lanes] = symbol = self._owners.take(
                slot.view(np.int64)
            )
            state[:] = (
                self.frequencies.take(symbol) * (state >> self.precision)
                + slot
                - self.starts.take(symbol)
            )
            underflow = np.flatnonzero(state < _MIN_STATE)
            if len(underflow) > len(words):
                raise CorruptDataError("A block ends before its last symbol")
            state[underflow], words = (
                state[underflow] << 32 | words[: len(underflow)],
                words[len(underflow) :],
            )
        if len(words) or (states != _MIN_STATE).any():
            raise CorruptDataError("A block doesn't lead back to the initial states")
        return symbols

    @cached_property
    def _owners(self) -> np.ndarray:
        return np.arange(len(self.frequencies), dtype=np.int32).repeat(
            self.frequencies.view(np.int64)
        )


def _lane_count(length: int) -> int:
    return min(length // _SYMBOLS_PER_LANE + 1, MAX_LANES)
