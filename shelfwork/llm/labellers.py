"""Heuristic labelling functions for text quality, and a label model that estimates their accuracies.

Each labelling function votes good or junk based on one text feature, or abstains. Accuracies are estimated from the
agreement between overlapping votes, without ground-truth labels (Dawid and Skene, 1979).
"""

from dataclasses import dataclass
from functools import cache
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfwork.llm.words import WHITE_SPACE, ngram_hashes, split_words, segment_sums

GOOD, JUNK = 1, -1

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it was for with as on be
    der die das und den von zu mit ist nicht ein eine
    le la les de des et un une du en que est
    el los las y del se por con para
"""

# Prior accuracy of each labelling function, and the weight of that prior as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10

_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _NON_ASCII = (
    1 << bit for bit in range(6)
)


class LabellingFunction(NamedTuple):
    """A rule that votes on the fraction of words with ``trait``, abstaining on texts shorter than ``min_words``."""

    trait: str
    min_words: int
    junk: tuple[float, float] | None
    good: tuple[float, float] | None = None


LABELLING_FUNCTIONS = (
    LabellingFunction("has_symbol", 4, junk=(0.3, 1)),
    LabellingFunction("shouts", 4, junk=(0.5, 1)),
    LabellingFunction("has_no_letter", 4, junk=(0.35, 1)),
    LabellingFunction("ends_in_pile", 4, junk=(0.3, 1)),
    LabellingFunction("echoes_word", 4, junk=(0.3, 1)),
    LabellingFunction("repeats_phrase", 8, junk=(0.6, 1)),
    LabellingFunction("is_stop_word", 25, junk=(0, 0.03), good=(0.15, 0.7)),
    LabellingFunction("ends_sentence", 40, junk=(0, 0.005), good=(0.04, 0.3)),
    LabellingFunction("is_fresh_prose", 1, junk=(0, 0.55), good=(0.7, 1)),
)


class WordFeatures:
    """Per-word features for a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, lower=False)
        data = np.frombuffer(words.data, np.uint8)
        byte_classes = np.frombuffer(
            words.data.translate(_byte_class_table()), np.uint8
        )
        class_masks = np.bitwise_or.reduceat(byte_classes, words.starts)
        last_byte = data[words.ends - 1]
        ends_in_punctuation = (
            byte_classes[words.ends - 1] & (_PUNCTUATION | _SYMBOL) > 0
        )

        self.bounds = words.bounds
        self.hashes = words.hashes()
        text_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts)
        salted_hashes = self.hashes + text_indices
        self.has_symbol = class_masks & _SYMBOL > 0
        self.shouts = class_masks & (_LOWER | _UPPER) == _UPPER
        self.has_no_letter = class_masks & (_LOWER | _UPPER | _NON_ASCII) == 0
        self.ends_in_pile = ends_in_punctuation & (data[words.ends - 2] == last_byte)
        self.echoes_word = np.diff(salted_hashes, prepend=np.uint64(0)) == 0
        self.repeats_phrase = _ends_repeated_ngram(salted_hashes, 3)
        self.is_stop_word = (
            _stop_word_table()[self.hashes.astype(np.uint16)] == self.hashes
        )
        self.ends_sentence = (
            (last_byte == ord(".")) | (last_byte == ord("?")) | (last_byte == ord("!"))
        ) & ~self.ends_in_pile
        is_long_uppercase = self.shouts & (words.ends - words.starts > 2)
        is_non_prose = (
            self.has_symbol | self.has_no_letter | self.ends_in_pile | is_long_uppercase
        )
        self.is_fresh_prose = ~(is_non_prose | self.repeats_phrase)
        self.shapes = (
            class_masks.astype(np.uint64) << 9
            | (last_byte * ends_in_punctuation).astype(np.uint64) << 1
            | self.ends_in_pile
        )

    def votes(self, labellers: tuple[LabellingFunction, ...]) -> np.ndarray:
        """Return the vote matrix (texts by labelling functions) of ``GOOD``, ``JUNK`` or 0 (abstain)."""
        n_words = np.diff(self.bounds)
        votes = np.zeros((len(n_words), len(labellers)), np.int8)
        for column, labeller in zip(votes.T, labellers):
            fraction = segment_sums(
                getattr(self, labeller.trait), self.bounds
            ) / np.maximum(n_words, 1)
            for vote, limits in ((GOOD, labeller.good), (JUNK, labeller.junk)):
                if limits:
                    column[
                        (n_words >= labeller.min_words)
                        & (limits[0] <= fraction)
                        & (fraction <= limits[1])
                    ] = vote
        return votes


@dataclass(frozen=True)
class LabelModel:
    """Models the prior probability of a good text and each labelling function's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, iterations: int = 100
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation over the distinct vote patterns and their counts."""
        model = cls(0.5, np.full(patterns.shape[1], PRIOR_ACCURACY))
        for _ in range(iterations):
            n_good = counts * model.posterior(patterns)
            n_correct = n_good @ (patterns == GOOD) + (counts - n_good) @ (
                patterns == JUNK
            )
            accuracies = (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
                counts @ (patterns != 0) + PRIOR_VOTES
            )
            model = cls((n_good.sum() + 1) / (counts.sum() + 2), accuracies)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good for each row of votes."""
        return sigmoid(logit(self.good_share) + votes @ logit(self.accuracies))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _ends_repeated_ngram(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a mask of the words that end a previously seen n-gram."""
    ngrams = ngram_hashes(hashes, ngram_size)
    position_bits = np.uint64(len(hashes).bit_length())
    sorted_keys = np.sort(
        ngrams << position_bits
        | np.arange(ngram_size - 1, len(hashes), dtype=np.uint64)
    )
    duplicates = sorted_keys[1:][np.diff(sorted_keys >> position_bits) == 0]
    is_repeated = np.zeros(len(hashes), np.bool_)
    is_repeated[duplicates ^ (duplicates >> position_bits << position_bits)] = True
    return is_repeated


@cache
def _byte_class_table() -> bytes:
    charset_classes = {
        ascii_lowercase: _LOWER,
        ascii_uppercase: _UPPER,
        digits: _DIGIT,
        ".,;:!?'\"()-": _PUNCTUATION,
    }
    byte_classes = {
        ord(character): byte_class
        for characters, byte_class in charset_classes.items()
        for character in characters
    }
    byte_classes |= dict.fromkeys(WHITE_SPACE, 0)
    return bytes(
        byte_classes.get(code, _SYMBOL if code < 128 else _NON_ASCII)
        for code in range(256)
    )


@cache
def _stop_word_table() -> np.ndarray:
    """Build a lookup table of stop word hashes, indexed by their lowest 16 bits."""
    hashes = split_words(pa.array([STOP_WORDS.encode()])).hashes()
    table = np.zeros(1 << 16, np.uint64)
    table[hashes.astype(np.uint16)] = hashes
    return table
