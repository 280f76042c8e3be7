"""Cut texts into the pieces that byte-level BPE merges within, without a regular expression.

The pieces are the matches of the split pattern that byte-level vocabularies of 50,000 tokens use:
English contractions; runs of letters, of numbers or of other characters, each with one space before
it; and runs of white space, whose last space goes to what follows.

Every character becomes a symbol, by its class and the characters after it.  A symbol is a function
from the state before a character to the state after it, and composing such functions is
associative.  So a block of many texts is scanned as a matrix, all its rows at once, and the states
at the rows' beginnings are put in afterwards.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import tiktoken

#: Characters scanned at once; a longer text is a block of its own.
BLOCK = 1 << 19
#: Stands between texts; no text can hold it.
_BETWEEN = 0x110000

# What has begun when a character is read; the last two are contractions with letters to come.
NOTHING, AFTER_SPACE, LETTERS, NUMBERS, OTHERS, BLANKS, ONE_LEFT, TWO_LEFT = range(8)
# Symbols.  LONE_BLANK and LAST_SPACE stand before a character that isn't white space, SHORT and LONG
# are apostrophes before one or two letters that make a contraction.  SPACE is a BLANK until then.
LETTER, NUMBER, OTHER, BLANK, LONE_BLANK, LAST_SPACE, SHORT, LONG, END, SPACE = range(10)

#: By symbol, the state after it for each state before it.
_NEXT = [
    (LETTERS,) * 6 + (NOTHING, ONE_LEFT),
    (NUMBERS,) * 8,
    (OTHERS,) * 8,
    (BLANKS,) * 8,
    (NOTHING,) * 8,
    (AFTER_SPACE,) * 8,
    tuple(OTHERS if s in (AFTER_SPACE, OTHERS) else ONE_LEFT for s in range(8)),
    tuple(OTHERS if s in (AFTER_SPACE, OTHERS) else TWO_LEFT for s in range(8)),
    (NOTHING,) * 8,
]
#: By symbol, the states whose piece it continues.
_JOINS = [
    {AFTER_SPACE, LETTERS, ONE_LEFT, TWO_LEFT},
    {AFTER_SPACE, NUMBERS},
    {AFTER_SPACE, OTHERS},
    {BLANKS},
    set(),
    set(),
    {AFTER_SPACE, OTHERS},
    {AFTER_SPACE, OTHERS},
    set(range(8)),
]
_BEGINS = np.array([[state not in joins for state in range(8)] for joins in _JOINS]).ravel()


def _closure() -> tuple[np.ndarray, np.ndarray]:
    """All functions that symbols compose to, and the table of their compositions."""
    functions = list(dict.fromkeys(_NEXT))
    for first in functions:  # grows meanwhile
        for then in _NEXT:
            if (both := tuple(then[s] for s in first)) not in functions:
                functions.append(both)
    number = {f: i for i, f in enumerate(functions)}
    table = [[number[tuple(g[s] for s in f)] for g in functions] for f in functions]
    return np.array(functions, np.uint8), np.array(table, np.uint16)


_APPLY, _COMPOSE = _closure()
_FUNCTION = np.array([_APPLY.tolist().index(list(f)) for f in _NEXT], np.uint16)


@cache
def character_classes() -> np.ndarray:
    """The class of each code point, as the installed tiktoken knows letters, numbers and white space."""
    classes = np.full(_BETWEEN + 1, OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, _BETWEEN)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK)):
        single_bytes = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        found = bytes(single_bytes.encode_ordinary(everything)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    classes[ord(" ")], classes[_BETWEEN] = SPACE, END
    return classes


def _symbols(points: np.ndarray) -> np.ndarray:
    """The symbol of each code point; the last one must be that between texts."""
    symbols = character_classes()[points]
    blank = (symbols == BLANK) | (symbols == SPACE)
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & (symbols[1:] != END))
    symbols[last] = np.where(symbols[last] == SPACE, LAST_SPACE, LONE_BLANK)
    symbols[symbols == SPACE] = BLANK
    quotes = np.flatnonzero(points == ord("'"))
    one, two = points[quotes + 1], points[np.minimum(quotes + 2, len(points) - 1)]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    for pair in ("re", "ve", "ll"):
        symbols[quotes[(one == ord(pair[0])) & (two == ord(pair[1]))]] = LONG
    return symbols


def _states_before(symbols: np.ndarray) -> np.ndarray:
    """The state before each symbol, by a scan over the composition of their functions."""
    width = int(len(symbols) ** 0.5) + 1
    rows = -(-len(symbols) // width)
    steps = np.zeros(rows * width, np.uint16)
    steps[: len(symbols)] = _FUNCTION[symbols]
    steps = np.ascontiguousarray(steps.reshape(rows, width).T)
    table, n = _COMPOSE.ravel(), np.uint16(len(_COMPOSE))
    for i in range(1, width):
        steps[i] = table[steps[i - 1] * n + steps[i]]
    entering, state = [], NOTHING
    for whole_row in steps[-1].tolist():
        entering.append(state)
        state = int(_APPLY[whole_row, state])
    after = _APPLY.ravel()[steps * np.uint16(8) + np.array(entering, np.uint16)].T.ravel()
    return np.concatenate([np.array([NOTHING], np.uint8), after[: len(symbols) - 1]])


def _scan(texts: list[str]) -> list[list[str]]:
    between = _BETWEEN.to_bytes(4, "little")
    points = np.frombuffer(between.join(t.encode("utf-32-le") for t in texts) + between, np.uint32)
    symbols = _symbols(points)
    begins = np.flatnonzero(_BEGINS[symbols * np.uint8(8) + _states_before(symbols)])
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    cuts = np.searchsorted(begins, offsets)
    found = []
    for text, offset, a, b in zip(texts, offsets.tolist(), cuts.tolist(), cuts[1:].tolist()):
        places = (begins[a:b] - offset).tolist()
        found.append([text[i:j] for i, j in zip(places, [*places[1:], len(text)])])
    return found


def pieces(texts: list[str]):
    """The pieces of each text, in order; together they are the text."""
    waiting, size = [], 0
    for text in texts:
        if waiting and size + len(text) > BLOCK:
            yield from _scan(waiting)
            waiting, size = [], 0
        waiting.append(text)
        size += len(text) + 1
    if waiting:
        yield from _scan(waiting)
