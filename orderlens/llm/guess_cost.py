"""Estimate the guesses needed to crack a password from its minimum-cost segmentation into common patterns.

The approach follows Wheeler, "Low-Budget Password Strength Estimation" (2016). Costs are log10 guess counts,
so segment costs are additive. Time and memory are linear in the password's length.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise, product
from typing import NamedTuple

# Common passwords and password fragments, in roughly descending order of frequency.
COMMON_WORDS = tuple("""
    password admin letmein welcome secret changeme login master test guest default root user pass token key
    example sample dummy none null true false redacted your here todo iloveyou love dragon monkey football
    baseball soccer hockey sunshine princess shadow superman batman trustno hello freedom whatever access
    flower computer internet server system office company summer winter spring autumn january february march
    april may june july august september october november december monday friday sunday michael jennifer
    jordan thomas robert daniel jessica charlie andrew ashley hunter killer pepper cookie cheese coffee orange
    apple banana purple silver golden tiger horse correct battery staple star wars magic money happy lucky
    """.split())
# The rows of a US keyboard, unshifted and shifted. Each row starts half a key to the right of the one above.
_KEYBOARD = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, 2 * column + row)
    for row, layers in enumerate(_KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
}
_NEIGHBOUR_STEPS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}
# Map common leetspeak characters back to letters.
_LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")
_LOWER_CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

_DAY = r"(?:[12]\d|3[01]|0?[1-9])"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_YEAR = r"(?:19|20)?\d\d"
# A regex for each date format, paired with the number of dates it covers.
_DATE_PATTERNS = tuple(
    (re.compile(f"(?=({pattern}))", re.ASCII), count)
    for pattern, count in (
        (r"(?:19|20)\d\d", 200),
        (rf"{_DAY}([-/._]?){_MONTH}\2{_YEAR}", 200 * 366),
        (rf"{_MONTH}([-/._]?){_DAY}\2{_YEAR}", 200 * 366),
        (rf"{_YEAR}([-/._]?){_MONTH}\2{_DAY}", 200 * 366),
    )
)

_MIN_WORD_LENGTH = 3
_MIN_WALK_LENGTH = 3
# Keys at either end of a keyboard walk may be adjacent by chance and belong to another pattern.
_WALK_MARGIN = 3
_MAX_REPEAT_PERIOD = 16
# An attacker also has to guess which of the five segment types comes next.
SEGMENT_COST = math.log10(5)
BRUTE_FORCE = "brute"


class Segment(NamedTuple):
    """The password span ``[start, end)``, matched as one ``kind`` of pattern."""

    kind: str
    start: int
    end: int
    cost: float


class GuessEstimate(NamedTuple):
    """A password's log10 guess count and the corresponding segmentation."""

    cost: float
    segments: list[Segment]


def character_cost(character: str) -> float:
    """Return the brute-force cost of a character, based on the size of its character class."""
    if not character.isascii():
        return 2.0
    return math.log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


class GuessCostEstimator:
    """Estimates guess costs for an attacker who tries ``words`` in order."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS) -> None:
        self.ranks = {
            word.lower(): rank for rank, word in reversed(list(enumerate(words, 1)))
        }
        self.prefixes = {
            word[:length]
            for word in self.ranks
            for length in range(_MIN_WORD_LENGTH, len(word) + 1)
        }

    def patterns(self, password: str) -> Iterator[Segment]:
        """Find all dictionary words, dates, repeats and keyboard walks in a password. Matches may overlap."""
        return chain(
            self._words(password),
            _match_dates(password),
            self._repeats(password),
            _match_keyboard_walks(password),
        )

    def estimate(self, password: str) -> GuessEstimate:
        """Find the minimum-cost segmentation of a password into pattern matches and brute-force spans."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(password):
            segments_by_end[segment.end].append(segment)

        # costs[i] is the minimum cost of the first i characters; backpointers[i] is the last segment on that path.
        costs, backpointers = [0.0], [None]
        brute_force = Segment(BRUTE_FORCE, 0, 0, 0.0)
        for index, character in enumerate(password):
            if costs[index] < costs[brute_force.start] + brute_force.cost:
                brute_force = Segment(BRUTE_FORCE, index, index, 0.0)
            brute_force = Segment(
                BRUTE_FORCE,
                brute_force.start,
                index + 1,
                brute_force.cost + character_cost(character),
            )
            best = min(
                [brute_force, *segments_by_end.pop(index + 1, ())],
                key=lambda seg: costs[seg.start] + seg.cost,
            )
            costs.append(costs[best.start] + best.cost + SEGMENT_COST)
            backpointers.append(best)

        segments, end = [], len(password)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return GuessEstimate(costs[-1], segments[::-1])

    def _words(self, password: str) -> Iterator[Segment]:
        lowercased = password.translate(_LOWER_CASE)
        for spelling in dict.fromkeys(
            [lowercased, lowercased.translate(_LEET_SUBSTITUTIONS)]
        ):
            for start in range(len(spelling)):
                end = start + _MIN_WORD_LENGTH
                while (
                    end <= len(spelling)
                    and (word := spelling[start:end]) in self.prefixes
                ):
                    if word in self.ranks:
                        substitution_count = sum(
                            a != b for a, b in zip(word, lowercased[start:end])
                        )
                        variant_count = (
                            _count_case_variants(password[start:end])
                            * 2**substitution_count
                        )
                        yield Segment(
                            "word",
                            start,
                            end,
                            math.log10(self.ranks[word] * variant_count),
                        )
                    end += 1

    def _repeats(self, password: str) -> Iterator[Segment]:
        for period in range(1, min(_MAX_REPEAT_PERIOD, len(password) // 2) + 1):
            for start, length in _true_runs(
                a == b for a, b in zip(password, password[period:])
            ):
                if (count := length // period + 1) > 1:
                    base_cost = (
                        self.estimate(password[start : start + period]).cost
                        - SEGMENT_COST
                    )
                    yield Segment(
                        "repeat",
                        start,
                        start + count * period,
                        base_cost + math.log10(count),
                    )


def _true_runs(flags: Iterable[bool]) -> Iterator[tuple[int, int]]:
    start = 0
    for flag, run in groupby(flags):
        length = sum(1 for _ in run)
        if flag:
            yield start, length
        start += length


def _count_case_variants(word: str) -> int:
    upper_count = sum(map(str.isupper, word))
    lower_count = sum(map(str.islower, word))
    if not upper_count:
        return 1
    if not lower_count or (upper_count == 1 and word[0].isupper()):
        return 2
    return sum(
        math.comb(upper_count + lower_count, count)
        for count in range(1, min(upper_count, lower_count) + 1)
    )


def _match_dates(password: str) -> Iterator[Segment]:
    for pattern, count in _DATE_PATTERNS:
        for match in pattern.finditer(password):
            separator_variants = 1 if match[1].isdigit() else 4
            yield Segment(
                "date", *match.span(1), math.log10(count * separator_variants)
            )


def _match_keyboard_walks(password: str) -> Iterator[Segment]:
    steps = [
        a and b and (b[0] - a[0], b[1] - a[1])
        for a, b in pairwise(map(_KEY_POSITIONS.get, password))
    ]
    for start, length in _true_runs(step in _NEIGHBOUR_STEPS for step in steps):
        for left_trim, right_trim in product(range(_WALK_MARGIN), repeat=2):
            first, last = start + left_trim, start + length - right_trim
            if last - first + 1 >= _MIN_WALK_LENGTH:
                # An attacker has to guess the direction and length of each straight run of keys.
                run_lengths = [
                    sum(1 for _ in run) for _, run in groupby(steps[first:last])
                ]
                cost = math.log10(len(_KEY_POSITIONS)) + sum(
                    math.log10(len(_NEIGHBOUR_STEPS) * n) for n in run_lengths
                )
                yield Segment("walk", first, last + 1, cost)
