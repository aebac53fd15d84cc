"""Passage extraction and MinHash signatures for cross-document deduplication.

There are two passage types. A *paragraph* is a line long enough not to be a common phrase; it gets one LSH key per
band. Text copied into the middle of a paragraph or across paragraph boundaries barely affects paragraph similarity,
so each run of words also contributes an *anchor*: its `min_words` window with the minimum hash (winnowing). Identical
runs select the same anchor regardless of position, and neighbouring runs usually do too. Shared anchors locate a
copied run approximately, and comparing the runs around them gives its exact boundaries.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from pacelake.llm.hashing import ngrams, prefix_sums, mix_hash

_WORD = re.compile(rb"(\S+)")

Span = tuple[int, int]


class RepeatedPassage(NamedTuple):
    """A passage whose `component` also occurs in other documents. `is_first` is true if none of them is earlier."""

    start: int
    end: int
    component: int
    node: int
    is_first: bool
    is_paragraph: bool


@dataclass(frozen=True)
class PassageMatcher:
    """Matching rules for duplicate passages.

    Paragraphs of at least `min_words` match when the Jaccard similarity of their shingle sets reaches `threshold`.
    A pair exactly at the threshold shares an LSH bucket with probability at least `recall`. A verbatim run of
    `run_words` is always detected.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64
    min_words: int = 30
    run_words: int = 50

    def __post_init__(self):
        if not (1 <= self.shingle_words <= self.min_words <= self.run_words):
            raise ValueError(
                "shingle_words, min_words and run_words must be positive and ascend"
            )
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    @cached_property
    def banding(self) -> tuple[int, int]:
        """LSH `(bands, rows)` that meet the target recall, maximizing rows per band to minimize false positives."""

        def required_bands(rows: int) -> int:
            return math.ceil(
                math.log1p(-self.recall) / math.log1p(-(self.threshold**rows))
            )

        rows = 1
        while required_bands(rows + 1) * (rows + 1) <= self.max_hashes:
            rows += 1
        return required_bands(rows), rows

    def passages(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the passages in `texts`, paragraphs first, and the LSH band keys of the paragraphs.

        Each passage row holds the text's index and word count, start and end word offsets, and two 64-bit hash halves.
        """
        lines = [line.split() for line in b"\n".join(texts).lower().split(b"\n")]
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(lines)), np.uint64
        )
        if len(word_hashes) < self.min_words:
            return np.empty((0, 6), np.int64), np.empty((0, self.banding[0]), np.int64)
        shingles = mix_hash(ngrams(word_hashes, self.shingle_words))
        overlap = self.shingle_words - 1
        hash_sums = prefix_sums(shingles), prefix_sums(mix_hash(shingles))

        line_offsets = prefix_sums(np.fromiter(map(len, lines), np.int64))
        offsets = line_offsets[
            prefix_sums(np.array([text.count(b"\n") + 1 for text in texts]))
        ]
        paragraphs = np.stack([line_offsets[:-1], line_offsets[1:]], axis=1)[
            np.diff(line_offsets) >= self.min_words
        ]
        is_anchor = self._mark_anchors(hash_sums[0], offsets)
        # Exclude windows that span exactly one paragraph, which would otherwise count as a duplicate of itself.
        is_anchor[line_offsets[:-1][np.diff(line_offsets) == self.min_words]] = False
        starts, ends = np.concatenate(
            [paragraphs, np.flatnonzero(is_anchor)[:, None] + [0, self.min_words]]
        ).T
        text_ids = offsets.searchsorted(starts, "right") - 1
        hashes = [
            (sums[ends - overlap] - sums[starts]).view(np.int64) for sums in hash_sums
        ]
        columns = [
            text_ids,
            np.diff(offsets)[text_ids],
            starts - offsets[text_ids],
            ends - offsets[text_ids],
            *hashes,
        ]
        return np.array(columns).T, self._band_keys(shingles, paragraphs - [0, overlap])

    def settle(
        self, repeats: Sequence[RepeatedPassage], n_words: int
    ) -> tuple[list[Span], set[tuple[int, int, int]]]:
        """Return a text's confirmed duplicate spans and the anchors whose shared runs may extend beyond them.

        Paragraphs are always confirmed; other passages only where they jointly cover `run_words` contiguous words.
        Each anchor is `(node, min_offset, max_offset)`, bounding how many words before it such a run can start.
        """
        covered = [
            (start, end)
            for start, end in merge_spans(repeats)
            if end - start >= self.run_words
        ]
        spans = merge_spans(
            covered + [repeat for repeat in repeats if repeat.is_paragraph]
        )
        span_starts = [left for left, _ in spans]
        margin = self.run_words - self.min_words
        unresolved = set()
        for start, end, _, node, _, _ in repeats:
            left, right = (
                spans[index - 1]
                if (index := bisect_right(span_starts, start))
                else (0, 0)
            )
            may_extend_left = max(start - margin, 0) < left
            may_extend_right = min(end + margin, n_words) > right
            if (may_extend_left or may_extend_right) and end - start == self.min_words:
                min_offset = 0 if may_extend_right else start - left + 1
                unresolved.add(
                    (
                        node,
                        min_offset,
                        (
                            margin
                            if may_extend_left
                            else min(end + margin - right - 1, margin)
                        ),
                    )
                )
        return spans, unresolved

    def runs(
        self, text: bytes, ranges: Iterable[Span]
    ) -> list[tuple[int, bytes, bool]]:
        """Return `(start, hash, already seen)` for each run of `run_words` words that starts within `ranges`."""
        words = text.lower().split()
        first_offsets = {}
        results = []
        for range_start, range_end in merge_spans(ranges):
            for start in range(
                max(range_start, 0), min(range_end, len(words) - self.run_words + 1)
            ):
                digest = xxh3_128_digest(
                    b" ".join(words[start : start + self.run_words])
                )
                results.append(
                    (start, digest, first_offsets.setdefault(digest, start) < start)
                )
        return results

    def shingle_set(self, paragraph: bytes) -> frozenset[bytes]:
        words = paragraph.lower().split()
        shifted = (islice(words, offset, None) for offset in range(self.shingle_words))
        return frozenset(map(b" ".join, zip(*shifted, strict=False)))

    def are_similar(self, left: frozenset, right: frozenset) -> bool:
        intersection_size = len(left & right)
        return (
            intersection_size / (len(left) + len(right) - intersection_size)
            >= self.threshold
        )

    def _mark_anchors(self, hash_sums: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of anchor windows, including each text's first and last so copies are covered end to end."""
        n_shingles = self.min_words - self.shingle_words + 1
        margin = self.run_words - self.min_words
        hashes = hash_sums[n_shingles:] - hash_sums[:-n_shingles]
        words_left = (offsets[1:].repeat(np.diff(offsets)) - np.arange(offsets[-1]))[
            : len(hashes)
        ]
        minima = _sliding_reduce(
            np.minimum, np.pad(hashes, (0, margin)), margin + 1
        ) * (words_left >= self.run_words)
        is_anchor = (
            _sliding_reduce(np.maximum, np.pad(minima, (margin, 0)), margin + 1)
            == hashes
        )
        is_anchor[offsets[offsets < len(hashes)]] = True
        return (is_anchor & (words_left > self.min_words)) | (
            words_left == self.min_words
        )

    def _band_keys(self, shingles: np.ndarray, spans: np.ndarray) -> np.ndarray:
        bands, rows = self.banding
        if not len(spans):
            return np.empty((0, bands), np.int64)
        # Multiplying by an odd number permutes the hashes. Pad with one hash so the last span's end index is in bounds.
        hashes = np.append(shingles, shingles[:1]).astype(np.uint32)
        factors = self._seeds.astype(np.uint32) | 1
        min_hashes = np.array(
            [np.minimum.reduceat(hashes * factor, spans.ravel()) for factor in factors]
        )
        return (
            mix_hash(min_hashes.T[::2] ^ self._seeds)
            .reshape(-1, bands, rows)
            .sum(axis=2)
            .view(np.int64)
        )

    @cached_property
    def _seeds(self) -> np.ndarray:
        return mix_hash(np.arange(math.prod(self.banding), dtype=np.uint64))


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding-window minimum or maximum over `width` values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def merge_spans(spans: Iterable[Sequence[int]]) -> list[Span]:
    """Merge overlapping or adjacent spans into sorted, disjoint spans. Each input begins with `(start, end)`."""
    merged = []
    for start, end in sorted(span[:2] for span in spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = merged[-1][0], end
    return merged


def remove_spans(text: bytes, spans: Iterable[Span]) -> bytes:
    """Remove sorted, disjoint word spans from `text`, keeping the whitespace on the side with more newlines."""
    parts, output, position = _WORD.split(text), [], 0
    for start, end in spans:
        leading = parts[2 * start]
        trailing = parts[2 * end]
        output += parts[position : 2 * start]
        position = 2 * end + 1
        use_trailing = start > 0 and (
            position == len(parts) or trailing.count(b"\n") > leading.count(b"\n")
        )
        output.append(trailing if use_trailing else leading)
    return b"".join(output + parts[position:])
