"""Estimate the number of guesses a pattern-aware attacker needs to crack a password (based on Wheeler 2016).

All costs are log10 of the number of guesses.
"""

import math
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

MIN_WORD, MAX_WORD = 3, 16

# Penalty for each segment after the first, since the attacker must also guess its pattern type.
JOIN_COST = math.log10(5)

# Brute-force cost per character. Attackers try likely characters first, so it is lower than any alphabet size implies.
CHARACTER_COST = 1.0

# US keyboard layout, unshifted and shifted. Each key is adjacent to the key above it and that key's right neighbour.
_KEY_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_ROWS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: complex(column, row)
    for rows in (_KEY_ROWS, _SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = (-1, 1, -1j, 1 - 1j, 1j, -1 + 1j)

# Reverses common leetspeak substitutions.
_LEET_TO_LETTERS = str.maketrans("4@310$57", "aaeiosst")

_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0?[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_ORDERS = ((_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR), (_YEAR, _MONTH, _DAY))
_DATE_PATTERN = re.compile(
    "|".join(sep.join(order) for order in _DATE_ORDERS for sep in ("", "[-./_]"))
)
_YEAR_PATTERN = re.compile("(?:19|20)[0-9]{2}")
_N_YEARS = 100

_MAX_REPEAT_UNIT_LENGTH = 8
_MAX_WALK_LENGTH = 24


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    cost: float


def min_cost_segmentation(
    value: str, ranks: Mapping[str, int]
) -> tuple[float, list[Segment]]:
    """Return the minimum cost of `value` and its segmentation. `ranks` ranks known words, most frequent first.

    Uses dynamic programming and runs in linear time. For each prefix, it tracks the cheapest segmentation overall
    and the cheapest ending in a brute-force segment, which the next character can extend without adding JOIN_COST.
    """
    segments_by_end: dict[int, list[Segment]] = {}
    for segment in find_patterns(value, ranks):
        segments_by_end.setdefault(segment.end, []).append(segment)
    costs = [-JOIN_COST]
    last_segments = [None]
    brute_start = 0
    for end in range(1, len(value) + 1):
        if (
            costs[end - 1]
            < costs[brute_start] + (end - 1 - brute_start) * CHARACTER_COST
        ):
            brute_start = end - 1
        brute_force = Segment(
            "brute_force", brute_start, end, (end - brute_start) * CHARACTER_COST
        )
        best = min(
            [brute_force, *segments_by_end.get(end, ())],
            key=lambda segment: costs[segment.start] + segment.cost,
        )
        costs.append(costs[best.start] + JOIN_COST + best.cost)
        last_segments.append(best)
    segments, end = [], len(value)
    while end:
        segments.append(last_segments[end])
        end = last_segments[end].start
    return max(costs[-1], 0.0), segments[::-1]


def find_patterns(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield every dictionary word, date, repeat and keyboard walk in `value`. Matches may overlap."""
    yield from _match_words(value, ranks)
    yield from _match_dates(value)
    yield from _match_repeats(value, ranks)
    yield from _match_keyboard_walks(value)


def _match_words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield dictionary matches. The guess count is the word's rank, doubled per capital or leetspeak substitution."""
    lowered = value.encode().lower().decode()
    for variant in dict.fromkeys([lowered, lowered.translate(_LEET_TO_LETTERS)]):
        for start in range(len(value)):
            for end in range(start + MIN_WORD, min(start + MAX_WORD, len(value)) + 1):
                if rank := ranks.get(word := variant[start:end]):
                    original = value[start:end]
                    n_changes = (
                        1
                        if original == word.upper() != word
                        else sum(a != b for a, b in zip(original, word))
                    )
                    yield Segment("word", start, end, math.log10(rank * 2**n_changes))


def _match_dates(value: str) -> Iterator[Segment]:
    for start in (
        match.start() for match in re.finditer("[0-9](?=[-./_0-9]{3})", value)
    ):
        if _YEAR_PATTERN.match(value, start):
            yield Segment("date", start, start + 4, math.log10(_N_YEARS))
        for end in range(start + 5, min(start + 10, len(value)) + 1):
            if _DATE_PATTERN.fullmatch(value, start, end):
                yield Segment(
                    "date",
                    start,
                    end,
                    math.log10(
                        365 * _N_YEARS * (1 if value[start:end].isdigit() else 4)
                    ),
                )


def _match_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield repeated substrings. The guess count is that of the repeated unit times the number of repetitions."""
    for unit_length in range(1, min(_MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1):
        for match in re.finditer(rf"(.{{{unit_length}}})\1+", value, re.DOTALL):
            unit_cost, _ = min_cost_segmentation(match[1], ranks)
            yield Segment(
                "repeat",
                *match.span(),
                unit_cost + math.log10(len(match[0]) // unit_length),
            )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield keyboard walks. The cost covers the starting key, the length, and each turn's position and direction."""
    positions = [_KEY_POSITIONS.get(key, math.nan) for key in value]
    moves = [curr - prev for prev, curr in zip(positions, positions[1:])]
    for start in range(len(moves)):
        turns = 0
        for last in range(start, min(start + _MAX_WALK_LENGTH - 1, len(moves))):
            if moves[last] not in _ADJACENT_KEY_OFFSETS:
                break
            if last > start:
                turns += moves[last] != moves[last - 1]
                length = last + 2 - start
                n_paths = (
                    len(_ADJACENT_KEY_OFFSETS)
                    * math.comb(length - 2, turns)
                    * (len(_ADJACENT_KEY_OFFSETS) - 1) ** turns
                )
                yield Segment(
                    "keyboard_walk",
                    start,
                    last + 2,
                    math.log10(len(_KEY_POSITIONS) * length * n_paths),
                )
