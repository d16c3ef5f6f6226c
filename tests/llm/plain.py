"""Slow and obvious versions of the operators, one text at a time, to compare them with."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def format_spans(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def strong_secrets(text: str | None) -> list[tuple]:
    assign = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = {
        "assign": (assign, 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    found = [
        (kind, *match.span())
        for kind, (pattern, group, least) in kinds.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= least
    ]
    return sorted(found, key=lambda span: span[1])


def personal_data(text: str | None) -> list[tuple]:
    def digits(value):
        return re.sub("[^0-9]", "", value)

    def luhn(value):
        doubled = "".join(
            str(int(digit) * (1 + place % 2))
            for place, digit in enumerate(digits(value)[::-1])
        )
        return sum(map(int, doubled)) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(digits(value)) <= 19 and luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, passes) in kinds.items()
        for match in re.finditer(pattern, text or "")
        if passes(match[0])
    ]


def quality_counts(text: str | None) -> tuple:
    """Words, their characters, symbols, duplicate lines, repeated words, and whether a base rule fails."""
    own = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = list(zip(own, own[1:], own[2:]))
    times = Counter(windows)
    repeated = len(
        {
            start + step
            for start, window in enumerate(windows)
            if times[window] > 1
            for step in range(3)
        }
    )
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(own) < 50 or 100 * repeated > 50 * len(own)
    return (
        len(own),
        sum(map(len, own)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def shingles(text: str | None, width: int = 5) -> frozenset:
    own = words((text or "").translate(_LOWER))
    starts = range(max(len(own) - width + 1, 1) if own else 0)
    return frozenset(" ".join(own[start : start + width]) for start in starts)


def duplicate_groups(
    texts: dict[int, str | None], percent: int = 75
) -> dict[int, tuple[int, int]]:
    """The number of shingles and the smallest reachable id, by id, from every pair of sets with a shingle in common."""
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    holders = defaultdict(list)
    parent = {doc_id: doc_id for doc_id in texts}
    for doc_id, own in sets.items():
        for shingle in own:
            holders[shingle].append(doc_id)

    def root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for (a, b), common in Counter(
        pair for ids in holders.values() for pair in combinations(ids, 2)
    ).items():
        if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {doc_id: (len(own), root(doc_id)) for doc_id, own in sets.items()}


def min_substring_edit_distance(passage: str, text: str) -> int:
    """The edit distance from a passage to the closest stretch of a text."""
    row = [0] * (len(text) + 1)
    for done, char in enumerate(passage, 1):
        above, row = row, [done]
        for place, other in enumerate(text):
            row.append(
                min(above[place] + (char != other), above[place + 1] + 1, row[-1] + 1)
            )
    return min(row)


def cross_entropies(
    rows: list[tuple[str | None, bool]], least: int, smoothing: float
) -> list[tuple[float, float]]:
    """Bits per token of each (text, in target) under the two models, which are counted anew without that text."""
    texts = [
        ([word.lower().strip(".,;:\"'()") for word in words(text)], in_target)
        for text, in_target in rows
    ]
    seen = Counter(word for own, in_target in texts if in_target for word in own)
    known = {word for word, count in seen.items() if count >= least}
    texts = [
        ([word if word in known else " unknown" for word in own] + [" end"], flag)
        for own, flag in texts
    ]
    background_scale = sum(len(own) for own, flag in texts if flag) / sum(
        len(own) for own, _ in texts
    )

    def bits(own, others, scale):
        ones = Counter(word for other in others for word in other)
        twos = Counter(
            pair for other in others for pair in zip([" end", *other], other)
        )
        size, total = ones.total(), 0.0
        for before, word in zip([" end", *own], own):
            alone = (scale * ones[word] + 1) / (scale * size + len(known) + 2)
            total -= math.log2(
                (scale * twos[before, word] + smoothing * alone)
                / (scale * ones[before] + smoothing)
            )
        return total / len(own)

    def both(place):
        own = texts[place][0]
        others = texts[:place] + texts[place + 1 :]
        target = [other for other, flag in others if flag]
        return bits(own, target, 1), bits(
            own, [other for other, _ in others], background_scale
        )

    return list(map(both, range(len(texts))))
