"""Brute-force reference implementations of selected operators, written directly from their definitions."""

import hashlib
import re
from collections import Counter
from functools import cache

WORD_PATTERN = r"[^ \t-\r]+"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def statistics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, lines, duplicate lines and words in repeated 5-grams."""
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def runs(
    words: list[str], min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every periodic run by trying each period at each word."""
    periodic_runs = []
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = bytes(a == b for a, b in zip(words, words[period:]))
        for match in re.finditer(
            b"\x01{%d,}" % (max(min_words, min_repeats * period) - period), match_mask
        ):
            run_words = words[match.start() : match.end() + period]
            if not any(
                run_words[shift:] == run_words[:-shift] for shift in range(1, period)
            ):
                periodic_runs.append((match.start(), len(run_words), period))
    return sorted(periodic_runs, key=lambda run: (run[0], run[2]))


def run_report(words: list[str]) -> tuple:
    """Compute a row of the periodic run report, excluding the ID column."""
    periodic_runs = runs(words)
    dropped_positions = {
        index
        for start, length, period in periodic_runs
        for index in range(start + period, start + length)
    }
    top_run = max(periodic_runs, key=lambda run: run[1] / run[2], default=None)
    return (
        len(periodic_runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        sha256("".join("%d,%d,%d\n" % run for run in periodic_runs)),
        sha256(
            " ".join(
                word
                for index, word in enumerate(words)
                if index not in dropped_positions
            )
        ),
    )


def find_turn_errors(turns: list[tuple[str, str]]) -> list[str | None]:
    """Return the first error for each (role, text) turn, or None if the turn is valid."""

    def find_error(index: int, text: str) -> str | None:
        if not re.search(WORD_PATTERN, text):
            return "blank"
        if turns[index] in turns[:index]:
            return "duplicate"
        return None if re.findall(WORD_PATTERN, text)[-1][-1] in ".!?" else "truncated"

    return [find_error(index, text) for index, (_, text) in enumerate(turns)]


def find_min_cost_repair(
    turns: list[tuple[str, str]],
) -> tuple[int, str, tuple[str, ...]]:
    """Return the cost, edit script and output lines of the minimum-cost repair.

    Searches all edit scripts left to right against the role pattern, breaking ties lexicographically.
    """
    errors = find_turn_errors(turns)

    @cache
    def repair_suffix(
        index: int, role_codes: str, n_inserts: int
    ) -> tuple[int, str, tuple[str, ...]]:
        if not re.fullmatch("s?(ua)*u?", role_codes):
            return 10**9, "", ()
        candidates = [
            (
                (
                    0
                    if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes)
                    else 10**9
                ),
                "",
                (),
            )
        ]

        def add_candidate(edit: str, cost: int, role: str | None, text: str) -> None:
            next_codes = (
                role_codes
                if role is None
                else (role_codes + (role[:1] or "?")).replace("uaua", "ua")
            )
            suffix = (
                repair_suffix(index, next_codes, n_inserts + 1)
                if edit == "I"
                else repair_suffix(index + 1, next_codes, 0)
            )
            candidates.append(
                (
                    cost + suffix[0],
                    edit + suffix[1],
                    (f"{role}:{text}",) * (role is not None) + suffix[2],
                )
            )

        for role in ("user", "assistant") if n_inserts < 3 else ():
            add_candidate("I", 5, role, "")
        if index < len(turns):
            (role, text), penalty = turns[index], 5 * (errors[index] == "truncated")
            add_candidate("D", 2, None, text)
            if errors[index] in (None, "truncated"):
                add_candidate("K", penalty, role, text)
                add_candidate("R", 1 + penalty, "user", text)
                add_candidate("R", 1 + penalty, "assistant", text)
        return min(candidates)

    return repair_suffix(0, "", 0)


def conversation_report(rows: list[tuple[int | None, str, str]]) -> tuple:
    """Compute a row of the conversation report, excluding the ID column, from unordered (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    cost, edit_script, lines = find_min_cost_repair(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(
            find_turn_errors(turns).count(error)
            for error in ("blank", "duplicate", "truncated")
        ),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in zip(turns, turns[1:])
        ),
        cost,
        edit_script,
        sha256("\n".join(lines)),
    )
