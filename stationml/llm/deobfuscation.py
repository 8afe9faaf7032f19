"""Deobfuscate words such as ``1d10t``, ``f o o l`` or ``fooool`` with a noisy channel model.

Each observed character can be kept, replaced by a look-alike letter or deleted. These candidates
form a lattice, and the Viterbi algorithm finds the most likely path given the channel costs and
a character language model fitted on the whole corpus.
"""

import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationml.batches import Batches
from stationml.llm.arrays import iter_batch_slices, make_sliced_udf
from stationml.llm.tables import text_or_empty

# Maps leetspeak characters and Cyrillic homoglyphs to the letters they may represent.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "\N{CYRILLIC SMALL LETTER A}": "a",
    "\N{CYRILLIC SMALL LETTER ES}": "c",
    "\N{CYRILLIC SMALL LETTER IE}": "e",
    "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}": "i",
    "\N{CYRILLIC SMALL LETTER O}": "o",
    "\N{CYRILLIC SMALL LETTER ER}": "p",
}
SEPARATORS = " .-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"

# Channel costs, in nats. A digit or symbol inside a word is rarely literal, whereas doubled
# letters are usually normal spelling.
_LOOK_ALIKE_COST = 1.5
_STRAY_SYMBOL_COST = 3.5
_SEPARATOR_COST = 1.5
_DOUBLED_COST = 7.0
_STRETCHED_COST = 0.5

# The model predicts one of 32 symbols from the previous three in the word: 0 for non-letters,
# 1 to 26 for a to z, and five hash buckets for all other letters.
_N_SYMBOLS = 32
_NGRAM_ORDER = 4
_N_CONTEXTS = _N_SYMBOLS ** (_NGRAM_ORDER - 1)

_LETTER = re.compile(r"[^\W\d_]")
_OBFUSCATION_HINT = re.compile(
    rf"[{re.escape(''.join(LOOK_ALIKES))}]|(\w)(?:\1|[{re.escape(SEPARATORS)}]+\w)"
)
_SPELLED_OUT = re.compile(r"(?<!\S)(?:\S {1,3}){2,}\S(?!\w)")
_REPEATS = re.compile(r"(.)\1+")
_MAX_CACHED_CHARS = 4_000_000

# A candidate decoding of one character: (output, symbol, channel cost). Empty output is a deletion.
Arc = tuple[str, int, float]


def fit_character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Fit a character n-gram model on all words and return each symbol's cost per context, in nats.

    Counts are pre-aggregated per partition, so neither the per-task shuffle nor the 4 MB model
    grows with the corpus. An empty corpus gives a uniform distribution.
    """
    partial_counts = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        _count_ngrams, "gram bigint, n bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((_N_SYMBOLS,) * _NGRAM_ORDER)
    counts.flat[totals["gram"].to_numpy()] = totals["n"].to_numpy()

    # Witten-Bell smoothing, from the shortest context to the longest.
    probabilities = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for n_dropped_axes in reversed(range(_NGRAM_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(n_dropped_axes)))
        n_distinct = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probabilities = (ngram_counts + n_distinct * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    costs = -np.log(probabilities).astype(np.float32).ravel()
    costs[0] = 0  # Make the cost of a gap between words independent of its length
    return costs


def deobfuscate_texts(
    docs: DataFrame,
    costs: np.ndarray,
    text_col: str = "text",
    restored_col: str = "restored",
) -> DataFrame:
    """Add a column with the full text lowercased and deobfuscated. Nulls become empty strings."""
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(costs)

    def init_task() -> Callable[[pa.Array], pa.Array]:
        deobfuscator = Deobfuscator(broadcast_costs.value)
        return lambda texts: pa.array(
            map(deobfuscator.restore, texts.to_pylist()), pa.string()
        )

    return docs.withColumn(
        restored_col, make_sliced_udf(init_task, "string")(text_or_empty(text_col))
    )


class WordCache(dict):
    """A dict that memoises a per-word function and is cleared when it exceeds its size limit."""

    def __init__(self, compute: Callable) -> None:
        self._compute, self._chars = compute, 0

    def __missing__(self, word: str):
        self._chars += len(word) + 1
        if self._chars > _MAX_CACHED_CHARS:
            self.clear()
            self._chars = 0
        value = self[word] = self._compute(word)
        return value


class Deobfuscator:
    """Decodes obfuscated text using the costs from `fit_character_model`."""

    def __init__(self, costs: np.ndarray) -> None:
        self._costs = memoryview(costs)
        self._words = WordCache(self.restore_word)
        self._readings = WordCache(_readings)

    def restore(self, text: str) -> str:
        """Return the most likely decoding, word by word, as the model context resets per word."""
        lookup = self._words.__getitem__
        lines = self.join_spelled_out(text).split("\n")
        return "\n".join(" ".join(map(lookup, line.split(" "))) for line in lines)

    def join_spelled_out(self, text: str) -> str:
        """Lowercase the text and decode each run of space-separated characters as one sequence."""
        return _SPELLED_OUT.sub(lambda match: self.restore_word(match[0]), text.lower())

    def restore_word(self, word: str) -> str:
        """Decode a lowercase word. Numbers and unambiguous words (the majority) are unchanged."""
        return (
            self._viterbi(word)
            if _OBFUSCATION_HINT.search(word) and _LETTER.search(word)
            else word
        )

    def lattice(self, observed: str) -> list[list[Arc]]:
        """Return the candidate arcs per character, adding a deletion arc for consecutive repeats."""
        lattice = [self._readings[char] for char in observed]
        for match in _REPEATS.finditer(observed):
            deletion_arc = (
                "",
                0,
                _DOUBLED_COST if len(match[0]) == 2 else _STRETCHED_COST,
            )
            repeats = slice(match.start() + 1, match.end())
            lattice[repeats] = [[*arcs, deletion_arc] for arcs in lattice[repeats]]
        return lattice

    def _viterbi(self, observed: str) -> str:
        costs = self._costs
        paths = {
            0: (0.0, "", None)
        }  # context -> (minimum cost, last output, backpointer)
        for arcs in self.lattice(observed):
            next_paths = {}
            for context, path in paths.items():
                for output, symbol, cost in arcs:
                    next_context, cost = context, cost + path[0]
                    if output:
                        ngram = context * _N_SYMBOLS + symbol
                        next_context = ngram % _N_CONTEXTS if symbol else 0
                        cost = cost + costs[ngram]
                    if (
                        next_context not in next_paths
                        or cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = (cost, output, path)
            paths = next_paths
        path = paths[
            min(
                paths,
                key=lambda final_context: paths[final_context][0]
                + costs[final_context * _N_SYMBOLS],
            )
        ]
        outputs = []
        while path:
            _, output, path = path
            outputs.append(output)
        return "".join(reversed(outputs))


def _readings(char: str) -> list[Arc]:
    is_leet_symbol = char in LOOK_ALIKES and not char.isalpha() and char not in "!("
    arcs = [(char, char_to_symbol(char), _STRAY_SYMBOL_COST if is_leet_symbol else 0.0)]
    arcs += [
        (letter, char_to_symbol(letter), _LOOK_ALIKE_COST)
        for letter in LOOK_ALIKES.get(char, "")
    ]
    return [*arcs, ("", 0, _SEPARATOR_COST)] if char in SEPARATORS else arcs


def char_to_symbol(char: str) -> int:
    """Return the model's symbol id for a lowercase character."""
    if not char.isalpha():
        return 0
    return string.ascii_lowercase.find(char) + 1 or 27 + ord(char) % 5


def _count_ngrams(batches: Batches) -> Batches:
    symbols_by_code = np.zeros(0, np.int32)
    counts = np.zeros(_N_SYMBOLS**_NGRAM_ORDER, np.int64)
    for batch in iter_batch_slices(batches, "text"):
        text = " ".join([" " * _NGRAM_ORDER, *batch["text"].to_pylist(), ""]).lower()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        new_symbols = [
            char_to_symbol(chr(code))
            for code in range(len(symbols_by_code), code_points.max() + 1)
        ]
        symbols_by_code = np.append(symbols_by_code, np.array(new_symbols, np.int32))
        symbols = symbols_by_code.take(code_points)
        ngrams = symbols[_NGRAM_ORDER - 1 :].copy()
        in_word = True
        for lag in range(1, _NGRAM_ORDER):
            lagged_symbols = symbols[_NGRAM_ORDER - 1 - lag : -lag] * in_word
            ngrams += lagged_symbols * _N_SYMBOLS**lag
            in_word = lagged_symbols != 0
        counts += np.bincount(ngrams, minlength=len(counts))
    ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": ngrams, "n": counts[ngrams]})
