r"""Vectorized pre-tokenization for byte-level BPE, splitting a batch of texts without a regex engine.

The split pattern is

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, which also resolves the pattern's limited lookahead. A small
finite automaton over these classes detects match starts. Running it is sequential, but composing its transition
functions is associative, so a parallel prefix scan gives the state at every position in a few array operations.
"""

from __future__ import annotations

import numpy as np

from daytally.llm.characters import CHAR_CLASS_TABLE, LETTER, NUMBER, OTHER, SPACE

# Lookahead classes: the last whitespace character before non-whitespace, and apostrophes that start a contraction.
_LAST_BLANK, _LAST_OTHER_SPACE, _APOSTROPHE_AND_ONE, _APOSTROPHE_AND_TWO = range(4, 8)
_CLASSES = range(8)

(
    _BETWEEN,
    _IN_LETTERS,
    _IN_NUMBERS,
    _IN_OTHERS,
    _IN_SPACE,
    _AFTER_BLANK,
    _ONE_TO_GO,
    _TWO_TO_GO,
) = _STATES = range(8)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_RUN_STATE_BY_CLASS = {LETTER: _IN_LETTERS, NUMBER: _IN_NUMBERS, OTHER: _IN_OTHERS}


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a character of this class starts a match."""
    if state in (_ONE_TO_GO, _TWO_TO_GO):
        return (_BETWEEN if state == _ONE_TO_GO else _ONE_TO_GO), False
    if char_class == SPACE:
        return _IN_SPACE, state != _IN_SPACE
    if char_class in (_LAST_BLANK, _LAST_OTHER_SPACE):
        return (_AFTER_BLANK if char_class == _LAST_BLANK else _BETWEEN), True
    run_state = _RUN_STATE_BY_CLASS.get(char_class, _IN_OTHERS)
    if state in (run_state, _AFTER_BLANK):
        return run_state, False
    return {_APOSTROPHE_AND_ONE: _ONE_TO_GO, _APOSTROPHE_AND_TWO: _TWO_TO_GO}.get(
        char_class, run_state
    ), True


def _build_transition_monoid() -> tuple[np.ndarray, np.ndarray]:
    """Return every state transition function that a text can induce, and their composition table.

    The per-class functions come first, followed by their start-of-text variants.
    """
    generators = [
        tuple(_transition(state, char_class)[0] for state in _STATES)
        for char_class in _CLASSES
    ]
    generators += [(function[_BETWEEN],) * len(_STATES) for function in generators]
    functions = list(generators)
    seen = set(generators)
    for first in functions:
        for second in generators:
            if (composed := tuple(second[state] for state in first)) not in seen:
                seen.add(composed)
                functions.append(composed)

    # Encode each function as an integer lookup key by treating its output states as digits.
    table = np.array(functions, np.uint8)
    place_values = len(_STATES) ** np.arange(len(_STATES), dtype=np.int32)
    key_order = np.argsort(table @ place_values)
    compositions = key_order[
        np.searchsorted(
            table @ place_values, table[:, table] @ place_values, sorter=key_order
        )
    ]
    return table, compositions.astype(np.uint16).ravel()


_FUNCTIONS, _COMPOSITIONS = _build_transition_monoid()
_STARTS_MATCH = np.array(
    [_transition(state, char_class)[1] for state in _STATES for char_class in _CLASSES]
)


def find_match_starts(codepoints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the match start positions for texts given as code points. The matches fully cover each text."""
    is_text_boundary = np.zeros(len(codepoints) + 1, bool)
    is_text_boundary[offsets] = True
    classes = _classify_code_points(codepoints, is_text_boundary)
    function_ids = classes + np.uint16(len(_CLASSES)) * is_text_boundary[:-1]
    prev_states = np.roll(
        _FUNCTIONS[:, _BETWEEN].take(_prefix_compositions(function_ids)), 1
    )
    prev_states[is_text_boundary[:-1]] = _BETWEEN
    return np.flatnonzero(
        _STARTS_MATCH.take(prev_states * np.uint8(len(_CLASSES)) + classes)
    )


def _classify_code_points(
    codepoints: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    classes = CHAR_CLASS_TABLE.take(codepoints)
    last_spaces = np.flatnonzero(
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_boundary[1:-1]
    )
    classes[last_spaces] = np.where(
        codepoints[last_spaces] == ord(" "), _LAST_BLANK, _LAST_OTHER_SPACE
    )
    apostrophes = np.flatnonzero(codepoints == ord("'"))
    for suffix in _CONTRACTIONS:
        candidates = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            candidates = candidates[~is_text_boundary[candidates + offset]]
            candidates = candidates[codepoints[candidates + offset] == ord(letter)]
        classes[candidates] = (
            _APOSTROPHE_AND_ONE if len(suffix) == 1 else _APOSTROPHE_AND_TWO
        )
    return classes


def _prefix_compositions(function_ids: np.ndarray) -> np.ndarray:
    """Compute an inclusive scan in linear work: compose adjacent pairs, recurse, then fill the even positions."""
    if len(function_ids) < 2:
        return function_ids
    prefixes = function_ids.copy()
    prefixes[1::2] = _prefix_compositions(
        _compose(function_ids[:-1:2], function_ids[1::2])
    )
    prefixes[2::2] = _compose(prefixes[1:-1:2], function_ids[2::2])
    return prefixes


def _compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _COMPOSITIONS.take(second * np.intp(len(_FUNCTIONS)) + first)
