"""Document-level text statistics used by the quality filtering rules."""

import numpy as np

from hirestream.llm.corpus import WHITE_SPACE
from hirestream.llm.hashing import Runs, is_word_char, mix64

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 5


def count_marks(chars: Runs, symbols: str) -> np.ndarray:
    """Count occurrences of the given ASCII ``symbols`` in each text."""
    is_symbol = np.zeros(129, bool)
    is_symbol[list(symbols.encode("ascii"))] = True
    return chars.tally(is_symbol.take(chars.values, mode="clip"))


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def count_repeated_words(words: Runs, ngram_size: int = _WINDOW_WORDS) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    ngrams = words.ngrams(ngram_size)
    text_indices = ngrams.owners()
    _, inverse, counts = np.unique(
        ngrams.values ^ mix64(text_indices), return_inverse=True, return_counts=True
    )
    repeated_indices = np.flatnonzero(counts[inverse] > 1)
    starts = (
        repeated_indices
        + (words.bounds - ngrams.bounds)[text_indices[repeated_indices]]
    )
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(ngram_size):
        is_covered[starts + offset] = True
    return words.tally(is_covered)


def text_counts(texts: list[str], chars: Runs, words: Runs) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` statistics for each text, given its code points and word hashes."""
    return {
        "n_words": words.sizes(),
        "word_chars": chars.sizes() - chars.tally(~is_word_char(chars.values)),
        "n_symbols": count_marks(chars, _SYMBOLS),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in texts], np.int64
        ),
        "n_repeat_words": count_repeated_words(words),
    }
