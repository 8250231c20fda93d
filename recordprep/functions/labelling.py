"""Entities from a linear model that labels words in their order.

The model is a table of features.  A feature is a prefix and a word: ``w=`` the
word itself, ``p=`` the word before it, ``q=`` the one before that, ``n=`` the
word after it; beyond the ends of a text the word is empty.  Each feature has a
weight for every label.  A word takes the label with the greatest sum, ties to
the first of ``LABELS``.  Neighbouring words with one label form an entity unless
punctuation that ends a phrase stands between them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame

LABELS = ("other", "person", "organization", "place")
# What the entity lists call the labels.
SHORT = (None, "PER", "ORG", "LOC")
PREFIXES = ("w=", "p=", "q=", "n=")
# Features that every task can hold; a larger model has to load itself.
MOST_FEATURES = 1_000_000

_WORD = re.compile(r"\w+")
_WITHIN = re.compile(r"[\s'’-]*")  # what may stand between the words of a name


class WordLabeller:
    """Callable from texts to their (label, entity) pairs in order."""

    def __init__(self, features: Iterable[tuple]):
        """``features``: the feature and its weights in the order of LABELS."""
        self.number = {"": 0}
        known = []
        for feature, *weights in features:
            if feature[:2] in PREFIXES:
                word = self.number.setdefault(feature[2:], len(self.number))
                known.append((PREFIXES.index(feature[:2]), word, weights))
        # One row of weights for each prefix and word, the last for unknown words.
        self.weights = np.zeros((len(PREFIXES), len(self.number) + 1, len(LABELS)), np.int64)
        for prefix, word, weights in known:
            self.weights[prefix, word] = weights

    def labels(self, words: list[str]) -> np.ndarray:
        """Label numbers of the words of one or more texts.  An empty word ends
        each text twice, so that no text sees the words of another."""
        unknown = len(self.number)
        at = np.array([0, 0, *[self.number.get(w, unknown) for w in words], 0])
        own, before, second, after = self.weights
        return (own[at[2:-1]] + before[at[1:-2]] + second[at[:-3]] + after[at[3:]]).argmax(axis=1)

    def __call__(self, texts: list[str]) -> list[list[tuple[str, str]]]:
        found = [list(_WORD.finditer(t)) for t in texts]
        labels = iter(self.labels([w for words in found for w in (*[m[0] for m in words], "", "")]).tolist())
        return [self._entities(t, words, [next(labels) for _ in range(len(words) + 2)]) for t, words in zip(texts, found)]

    @staticmethod
    def _entities(text: str, words: list[re.Match], labels: list[int]) -> list[tuple[str, str]]:
        spans: list[list[int]] = []
        for word, label in zip(words, labels):
            if spans and spans[-1][0] == label and _WITHIN.fullmatch(text, spans[-1][2], word.start()):
                spans[-1][2] = word.end()
            else:
                spans.append([label, word.start(), word.end()])
        return [(SHORT[label], text[start:end]) for label, start, end in spans if label]


def shared_labeller(model: DataFrame, most: int = MOST_FEATURES) -> Callable[[], WordLabeller]:
    """A function that gives each task the labeller of the table ``model``.

    The table is sent to all executors once, so its size is checked first."""
    rows = model.select("feature", *LABELS).limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"a model of over {most} features must be loaded by the tasks (functions.entities.model_entities)")
    sent = model.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])
    return lambda: WordLabeller(sent.value)
