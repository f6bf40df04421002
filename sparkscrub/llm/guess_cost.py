"""How many guesses a password would take: the cheapest way to compose it from guessable parts."""

from __future__ import annotations

import math
import re

#: Rows of a US keyboard and how far each is shifted to the right, in keys.
KEY_ROWS = (("1234567890-=", 0.0), ("qwertyuiop[]", 0.5), ("asdfghjkl;'", 0.75), ("zxcvbnm,./", 1.25))
KEYS = {key: (place + shift, row) for row, (keys, shift) in enumerate(KEY_ROWS) for place, key in enumerate(keys)}
DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
LONGEST_WORD = 20
LONGEST_REPEATED = 16
YEARS, DAYS, WALK_TURNS = 120, 366, 4.6
TWICE = math.log10(2)


def character_cost(character: str) -> float:
    """log10 of the characters that one has to try: digits, letters of one case, or anything else."""
    return math.log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def step(before: str, after: str) -> tuple[bool, int] | None:
    """Direction from one key to a neighbouring one, or None if they are no neighbours."""
    if before == after or before not in KEYS or after not in KEYS:
        return None
    (x, row), (x2, row2) = KEYS[before], KEYS[after]
    return (x2 > x, row2 - row) if abs(x2 - x) <= 1 and abs(row2 - row) <= 1 else None


def suffix_costs(value: str, ranks: dict[str, int]) -> list[float]:
    """log10 of the guesses needed for each suffix of ``value``, the whole first and the empty one last.

    Dynamic programming from the end: the cheapest way to compose a suffix is its first part and the
    cheapest way to compose the rest. Parts are words (their rank in ``ranks``, which is lower case),
    dates, repeats of up to 16 characters, keyboard walks of three keys or more, and single characters by
    brute force. Each part after the first doubles the guesses, since one has to try where it starts.
    The work grows in proportion to the length.
    """
    size = len(value)
    lower = value.lower() if len(value.lower()) == size else value
    alone, after = [0.0] * (size + 1), [0.0] * (size + 1)  # cost of a suffix at the start of a value, and further on
    equal = [0] * (LONGEST_REPEATED + 1)  # for each period, characters from here on that equal the one a period later
    walk_end, turns, direction = size, 0, None
    for i in range(size - 1, -1, -1):
        parts = []
        for j in range(i + 2, min(size, i + LONGEST_WORD) + 1):
            if rank := ranks.get(lower[i:j]):
                parts.append((j, math.log10(rank) + (TWICE if value[i:j] != lower[i:j] else 0.0)))
        if value[i].isdigit() and (date := DATE.match(value, i)):
            parts.append((date.end(), math.log10(YEARS * (DAYS if date.end() - i > 4 else 1))))
        repeated = 0
        for period in range(min(LONGEST_REPEATED, size - i - 1), 0, -1):
            equal[period] = equal[period] + 1 if value[i] == value[i + period] else 0
            if equal[period] >= period:
                repeated = period
        if repeated:
            times = equal[repeated] // repeated + 1
            parts.append((i + repeated * times, sum(map(character_cost, value[i:i + repeated])) + math.log10(times)))
        taken = step(lower[i], lower[i + 1]) if i + 1 < size else None
        if taken is None:
            walk_end, turns = i + 1, 0
        else:
            turns += taken != direction
        direction = taken
        if walk_end - i >= 3:
            parts.append((walk_end, math.log10(len(KEYS) * (walk_end - i)) + turns * math.log10(WALK_TURNS)))
        forced = character_cost(value[i]) + after[i + 1]
        whole = min((cost + after[end] for end, cost in parts), default=math.inf)
        alone[i], after[i] = min(forced, whole), min(forced, whole + TWICE)
    return alone


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """log10 of the guesses needed for ``value``; 0 for an empty one."""
    return suffix_costs(value, ranks)[0]
