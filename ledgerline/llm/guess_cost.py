"""How many guesses a password withstands: the cheapest way to put it together.

A password is cut into segments, each a common word, a date, a repeat, a walk over the keyboard or
alphabet, or plain characters to be tried one by one. Dynamic programming finds the segmentation
that needs the fewest guesses. Costs are powers of ten, so costs of segments add up.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

# Common passwords and words that people build passwords from, most frequent first.
WORDS = """password admin welcome login letmein qwerty dragon master monkey shadow sunshine princess
football baseball superman batman secret changeme default example test user root guest hello love
summer winter spring autumn monday friday january december flower freedom whatever trustno access
michael jordan charlie thomas hunter ranger buster soccer hockey george andrew jessica pepper ginger
computer internet service server system database production development staging company office home
house family money please none null true false string value token public private enter your here
insert placeholder dummy sample demo temp""".split()
# Rows of a keyboard and other sequences in which neighbours follow each other.
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "azertyuiop", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc")

_LEET = str.maketrans("4@3105$7", "aaeiosst")
_WORD_COST = {word: math.log10(rank + 2) for rank, word in enumerate(WORDS)}
# Longest word of a dictionary that is looked for.
LONGEST_WORD = 24
_STEPS = {pair for walk in WALKS for way in (walk, walk[::-1]) for pair in zip(way, way[1:], strict=False)}
_DATE = re.compile(
    r"(?:19|20)\d\d[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01])"
    r"|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)?\d\d|(?:19|20)\d\d"
)
# Longest part whose repeats are looked for.
_LONGEST_PART = 8
_CASE_OR_LEET_COST = 0.6
_SEGMENT_COST = 0.3


def _alphabet(text: str) -> int:
    size = sum(n for n, hit in ((10, re.search(r"\d", text)), (26, re.search("[a-z]", text)), (26, re.search("[A-Z]", text))) if hit)
    return size + (33 if re.search(r"[^0-9A-Za-z]", text) else 0)


def word_costs(ranked: Iterable[str]) -> dict[str, float]:
    """Costs of further words, most frequent first, and of the common ones."""
    costs = {word: math.log10(rank + 2) for rank, word in enumerate(ranked)}
    return costs | {word: min(cost, costs.get(word, cost)) for word, cost in _WORD_COST.items()}


def guess_cost(password: str, words: Mapping[str, float] = _WORD_COST) -> float:
    """Power of ten of the guesses needed for a password; 0 for an empty one. ``words`` is the
    dictionary, with the cost of each lower-case word."""
    n, lower = len(password), password.lower()
    plain, single = lower.translate(_LEET), math.log10(max(_alphabet(password), 2))
    best = [0.0] + [math.inf] * n

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    walk_end = 0
    # For each length of a repeated part, where the characters stop to equal those one part later.
    # Each end only moves forward, so long values take linear time.
    same_end = [0] * (_LONGEST_PART + 1)
    for i in range(n):
        here = best[i]
        reach(i + 1, here + single)
        for j in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            if (cost := words.get(plain[i:j])) is not None:
                changed = password[i:j] != plain[i:j]
                reach(j, here + _SEGMENT_COST + cost + _CASE_OR_LEET_COST * changed)
        if date := _DATE.match(password, i):
            reach(date.end(), here + _SEGMENT_COST + (2.1 if len(date[0]) == 4 else 4.6))
        for part in range(1, _LONGEST_PART + 1):
            end = max(same_end[part], i)
            while end + part < n and password[end] == password[end + part]:
                end += 1
            same_end[part] = end
            times = (end - i) // part + 1
            if times > 1:
                if times * part > 2:
                    reach(i + times * part, here + _SEGMENT_COST + single * part + math.log10(times))
                break
        if walk_end <= i + 1:
            walk_end = i + 1
            while walk_end < n and (lower[walk_end - 1], lower[walk_end]) in _STEPS:
                walk_end += 1
        if walk_end - i > 2:
            reach(walk_end, here + _SEGMENT_COST + 1.7 + math.log10(walk_end - i))
    return best[n]
