"""Sets of five-word shingles as sorted 64-bit names."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from visitlens.llm.words import Texts, mix, owners, window_names, words_of

SHINGLE_WORDS = 5


@dataclass(frozen=True)
class Sets:
    """Sorted distinct shingles of each text: ``names[bounds[i]:bounds[i + 1]]``; ``sets`` names the whole set."""

    names: np.ndarray
    bounds: np.ndarray
    sets: np.ndarray


def shingle_sets(texts: Texts, width: int = SHINGLE_WORDS) -> Sets:
    """Shingles of each text, A to Z in lower case.

    A text of fewer than ``width`` words has its whole word sequence as its one
    shingle, and a text without words has none.
    """
    words = words_of(texts, lower=True)
    docs = owners(words.bounds)
    rows = window_names(words.names, width)
    at = np.flatnonzero(docs[:len(rows)] == docs[width - 1:]) if len(rows) else np.zeros(0, np.int64)
    names, holders = [rows[at]], [docs[at]]
    sizes = np.diff(words.bounds)
    for short in range(1, width):
        few = np.flatnonzero(sizes == short)
        names.append(window_names(words.names, short, seed=short + 100)[words.bounds[few]])
        holders.append(few)
    names, holders = np.concatenate(names), np.concatenate(holders)
    order = np.lexsort((names, holders))
    names, holders = names[order], holders[order]
    new = np.ones(len(names), dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (holders[1:] != holders[:-1])
    names, holders = names[new], holders[new]
    bounds = np.searchsorted(holders, np.arange(len(texts) + 1))
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(names + np.uint64(11)), dtype=np.uint64)])
    sets = mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
    return Sets(names, bounds, sets)
