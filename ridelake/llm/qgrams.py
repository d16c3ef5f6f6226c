"""Approximate passage search over a batch of texts, using the q-gram lemma as a candidate filter.

A match of a passage of m characters with at most k edits preserves at least m + 1 - q(k + 1) of its q-grams, and they
lie on k + 1 adjacent diagonals of the dot plot. Aligning only the overlapping diagonal bands with that many hits
therefore misses no matches (Rasmussen et al., "Efficient q-Gram Filters for Finding All epsilon-Matches", 2006).

Each passage is indexed once. The hit threshold and the alignment apply to each of its sliding windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ridelake.llm.batches import (
    to_list_array,
    positions_within_groups,
    slice_by_size,
    to_struct_array,
)

Q = 8

# Cap the edit budget of short passages so that a band always needs this many hits, or all q-grams if there are fewer.
_MIN_HITS = 12

# A shared phrase gives every surrounding window enough hits. A second filter on shorter q-grams drops those candidates.
_SHORT_Q = 4

_HITS_AT_ONCE = 1 << 19
_BAND_BATCH_SIZE = 1 << 12
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def edit_budget(length: int | np.ndarray, edit_percent: int) -> np.ndarray:
    return np.clip((length + 1 - Q - _MIN_HITS) // Q, 0, length * edit_percent // 100)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _normalise_code_points(codes: np.ndarray) -> np.ndarray:
    """Lowercase alphanumeric code points and replace all others with a space."""
    code_counts = np.bincount(codes)
    lookup = np.full(len(code_counts), _SPACE, "<u4")
    for code in np.flatnonzero(code_counts).tolist():
        if chr(code).isalnum():
            lookup[code] = ord(chr(code).lower()[0])
    return lookup[codes]


def _collapsed_space_indices(codes: np.ndarray) -> np.ndarray:
    """Return the indices that remain after collapsing each run of spaces to its first space."""
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    return np.flatnonzero(keep_mask)


def normalised(text: str) -> str:
    """Normalise a text so that matching ignores case, punctuation and spacing."""
    codes = _normalise_code_points(_to_code_points(text))
    return codes[_collapsed_space_indices(codes)].tobytes().decode("utf-32-le").strip()


class WindowConfig(NamedTuple):
    """Sliding windows to match in a passage: any ``chars`` consecutive characters or ``words`` consecutive words.

    Word windows are extended to at least ``min_chars`` characters. A passage shorter than ``chars`` is also matched
    as a whole.
    """

    chars: int
    words: int
    min_chars: int

    def of(self, passage: str) -> np.ndarray:
        """Return a (start, end) row for each window of the passage."""
        width = min(self.chars, len(passage))
        char_windows = np.arange(len(passage) + 1 - width)[:, None] + [0, width]
        word_boundaries = np.flatnonzero(_to_code_points(f" {passage} ") == _SPACE)
        ends = word_boundaries[self.words :] - 1
        starts = np.minimum(
            word_boundaries[: len(ends)], max(len(passage) - self.min_chars, 0)
        )
        ends = np.maximum(ends, starts + self.min_chars)
        return np.concatenate(
            (char_windows, np.column_stack((starts, ends))[ends - starts < width])
        )


class PassageIndex:
    """A q-gram index over concatenated passages, which must be normalised and at least ``Q`` characters each.

    If ``windows`` is not given, only whole passages are matched.
    """

    def __init__(
        self,
        passages: list[str],
        edit_percent: int,
        windows: WindowConfig | None = None,
    ):
        sizes = np.array(list(map(len, passages)))
        self.codes = _to_code_points("".join(passages))
        self.bases = np.cumsum(sizes) - sizes
        local_spans = (
            windows.of(passage) if windows else np.array([[0, len(passage)]])
            for passage in passages
        )
        spans = np.concatenate(
            [span + base for span, base in zip(local_spans, self.bases)]
        )
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        self.starts = spans[:, 0].copy()
        self.lengths = spans[:, 1] - spans[:, 0]
        self.longest = int(self.lengths.max())
        self.budgets = edit_budget(self.lengths, edit_percent)
        self.thresholds = self.lengths + 1 - Q * (self.budgets + 1)
        self.least_hits, self.stride = (
            int(self.thresholds.min()),
            int(self.budgets.max()) + 1,
        )

        offsets = np.repeat(self.bases, sizes + 1 - Q) + positions_within_groups(
            sizes + 1 - Q
        )
        self.bits = min(len(offsets).bit_length() + 5, 23)
        slots = self._slots(self.codes)[offsets]
        order = np.argsort(slots)
        self.offsets = offsets[order]
        self.first = np.searchsorted(
            slots[order], np.arange((1 << self.bits) + 1, dtype=np.uint32)
        ).astype(np.int32)
        self.filled = self.first[1:] > self.first[:-1]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a table slot. Collisions only add hits, so they cannot cause false negatives."""
        hashes = np.zeros(max(len(codes) + 1 - Q, 0), np.uint32)
        for shift in range(Q):
            hashes += codes[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> 32 - self.bits

    def _bands(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of candidates that pass both q-gram filters, in the row format of ``_crowded``."""
        slots = self._slots(text)
        positions = np.flatnonzero(self.filled[slots])
        slot_starts = self.first[slots[positions]]
        counts = self.first[slots[positions] + 1] - slot_starts
        for chunk in slice_by_size(counts, _HITS_AT_ONCE):
            chunk = slice(
                chunk.start,
                np.searchsorted(
                    positions, positions[chunk.stop - 1] + self.longest + self.stride
                ),
            )
            offsets = self.offsets[
                np.repeat(slot_starts[chunk], counts[chunk])
                + positions_within_groups(counts[chunk])
            ]
            candidates = self._crowded(
                offsets, np.repeat(positions[chunk], counts[chunk]) - offsets
            )
            for batch in np.split(
                candidates, range(_BAND_BATCH_SIZE, len(candidates), _BAND_BATCH_SIZE)
            ):
                yield batch[self._has_short_grams(text, batch[:, 0], batch[:, 1])]

    def _crowded(self, offsets: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
        """Return (window, band's first diagonal, one hit's diagonal) rows for bands that meet a window's hit threshold.

        Bands are two strides wide, so each hit falls in two bands. After sorting by band and offset, a window's hits
        are contiguous.
        """
        width = 2 * self.stride
        band_key_range = len(self.codes) + self.longest
        bands, lanes = np.divmod(diagonals, self.stride)
        keys = (bands * band_key_range + offsets) * width + lanes
        keys = np.sort(
            np.concatenate((keys, keys - band_key_range * width + self.stride))
        )
        hits = keys // width
        lookahead = hits[self.least_hits - 1 :]
        run_starts = np.flatnonzero(
            lookahead - hits[: len(lookahead)] <= self.longest - Q
        )
        # A hit is the first hit of every window that contains it and starts after the previous hit.
        gaps = np.where(
            run_starts > 0,
            np.minimum(hits[run_starts] - hits[run_starts - 1], self.longest),
            self.longest,
        )
        low, high = (
            np.searchsorted(
                self.starts, hits[run_starts] % band_key_range - lookback, side="right"
            )
            for lookback in (gaps, 0)
        )
        windows, run_starts = np.repeat(low, high - low) + positions_within_groups(
            high - low
        ), np.repeat(run_starts, high - low)
        bands = hits[run_starts] // band_key_range
        run_ends = run_starts + self.thresholds[windows] - 1
        last_hits, lanes = np.divmod(keys.take(run_ends, mode="clip"), width)
        meets_threshold = (run_ends < len(keys)) & (
            last_hits
            <= bands * band_key_range + self.starts[windows] + self.lengths[windows] - Q
        )
        return np.column_stack(
            (windows, bands * self.stride, bands * self.stride + lanes)
        )[meets_threshold]

    def _has_short_grams(
        self, text: np.ndarray, windows: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Check whether each window has enough short q-gram hits around its band. Nearby windows share comparisons."""
        tiles, local_starts = np.divmod(self.starts[windows], self.longest)
        _, unique_idx, inverse_idx = np.unique(
            bands * len(self.codes) + tiles, return_index=True, return_inverse=True
        )
        n_rows = 2 * self.longest
        n_lanes = 3 * self.stride
        offsets = (
            tiles[unique_idx] * self.longest + np.arange(n_rows + n_lanes)[:, None]
        )
        passage_chars = self.codes.take(offsets[:n_rows], mode="clip")
        text_chars = text.take(offsets + bands[unique_idx] - self.stride, mode="clip")
        hit_mask = np.zeros((n_rows + 2 - _SHORT_Q, len(unique_idx)), bool)
        for lane in range(n_lanes):
            char_matches = text_chars[lane : lane + n_rows] == passage_chars
            hit_mask[1:] |= np.all(
                [
                    char_matches[shift : shift + len(hit_mask) - 1]
                    for shift in range(_SHORT_Q)
                ],
                axis=0,
            )
        prefix_sums = np.cumsum(hit_mask, axis=0)
        n_grams = self.lengths[windows] + 1 - _SHORT_Q
        return (
            prefix_sums[local_starts + n_grams, inverse_idx]
            - prefix_sums[local_starts, inverse_idx]
            >= n_grams - _SHORT_Q * self.budgets[windows]
        )

    def _verified(
        self,
        text: np.ndarray,
        windows: np.ndarray,
        bands: np.ndarray,
        hit_diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return (window, start, end, edits) rows for the candidates within their edit budget.

        Windows that match exactly on their hit's diagonal skip alignment.
        """
        offsets = np.arange(self.longest)[:, None]
        starts = self.starts[windows]
        lengths = self.lengths[windows]
        chars = self.codes.take(starts + offsets, mode="clip")
        is_inexact = (
            (text.take(starts + hit_diagonals + offsets, mode="clip") != chars)
            & (offsets < lengths)
        ).any(axis=0)
        matches = np.column_stack(
            (
                windows,
                starts + hit_diagonals,
                starts + hit_diagonals + lengths,
                np.zeros_like(windows),
            )
        )
        if is_inexact.any():
            matches[is_inexact, 1:] = self._aligned(
                text,
                chars[:, is_inexact],
                lengths[is_inexact],
                (starts + bands)[is_inexact],
            )
        return matches[matches[:, 3] <= self.budgets[windows]]

    def _aligned(
        self,
        text: np.ndarray,
        codes: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return a (start, end, edits) row for the best banded alignment of each column of ``codes``.

        Each cell of the dynamic programming table encodes ``edits * width + start_lane``, where a lane is a diagonal's
        offset within the table.
        """
        width = 3 * self.stride
        lanes = np.arange(width, dtype=np.int32)[:, None]
        origins = diagonals - self.stride
        text_chars = text.take(
            origins + np.arange(self.longest + width)[:, None], mode="clip"
        )
        costs = np.tile(lanes, len(lengths))
        for row, chars in enumerate(codes):
            next_costs = costs + np.int32(width) * (
                text_chars[row : row + width] != chars
            )
            np.minimum(next_costs[:-1], costs[1:] + width, out=next_costs[:-1])
            costs = np.where(
                row < lengths,
                np.minimum.accumulate(next_costs - lanes * width) + lanes * width,
                costs,
            )
        edits, start_lane = np.divmod(costs.min(axis=0), width)
        return np.column_stack(
            (origins + start_lane, origins + costs.argmin(axis=0) + lengths, edits)
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the matches in each text, with their ``passage`` index, ``start``, ``end`` and ``edits``.

        ``start`` and ``end`` are code point offsets into the original text. Windows of the same passage that overlap in
        a text are merged into one match with their minimum edit count. ``part_start`` and ``part_end`` give the range
        of the passage that they cover.
        """
        strings = texts.to_pylist()
        # Crossing the separator costs more edits than any budget allows, so a match cannot span two texts.
        separator = " " * self.stride
        ends = np.cumsum([len(string) + self.stride for string in strings])
        starts = np.concatenate(([0], ends[:-1])) + self.stride
        codes = _normalise_code_points(
            _to_code_points(separator.join(["", *strings, ""]))
        )
        codes[np.concatenate(([0], ends))[:, None] + np.arange(self.stride)] = 0
        positions = _collapsed_space_indices(codes)
        text = codes[positions]

        match_batches = [
            np.empty((0, 4), np.int64),
            *(self._verified(text, *batch.T) for batch in self._bands(text)),
        ]
        window, start, end, edits = np.concatenate(match_batches).T
        text_idx = np.searchsorted(ends, positions[(start + end) // 2], side="right")
        start, end = (
            np.clip(
                positions.take(offset, mode="clip"), starts[text_idx], ends[text_idx]
            )
            for offset in (start, end)
        )
        passage_idx = np.searchsorted(self.bases, self.starts[window], side="right") - 1
        part_start = self.starts[window] - self.bases[passage_idx]

        order = np.lexsort((start, passage_idx, text_idx))
        group_offsets = np.cumsum(
            np.diff((text_idx * len(self.bases) + passage_idx)[order], prepend=-1) > 0
        ) * len(codes)
        prev_max_end = np.maximum.accumulate(np.append(0, group_offsets + end[order]))[
            :-1
        ]
        run_starts = np.flatnonzero(group_offsets + start[order] >= prev_max_end)
        matches = to_struct_array(
            passage=passage_idx[order][run_starts],
            start=(start - starts[text_idx])[order][run_starts],
            end=np.maximum.reduceat((end - starts[text_idx])[order], run_starts),
            edits=np.minimum.reduceat(edits[order], run_starts),
            part_start=np.minimum.reduceat(part_start[order], run_starts),
            part_end=np.maximum.reduceat(
                (part_start + self.lengths[window])[order], run_starts
            ),
        )
        return to_list_array(matches, text_idx[order][run_starts], len(texts))
