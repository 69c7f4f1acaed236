"""Quality classifier: expected quality grade of documents from their wording and form."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from actilake.llm import ordinal
from actilake.llm.words import Words, mix

_CLASS = np.full(256, 4)  # upper case, lower case, digit, mark, and other bytes of words
for i, chars in enumerate((range(65, 91), range(97, 123), range(48, 58), b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")):
    _CLASS[list(chars)] = i


def form_and_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shares of a text's words with a feature: the word, its last bytes, its form, and whether it repeats the last one."""
    text, n = words.text_of_word(), len(words.first) - 1
    if not len(words):
        return (np.zeros(0, int),) * 2 + (np.zeros(0),)
    hashes, kinds = words.hashes(), _CLASS[words.data]
    tail = words.hashes(np.maximum(words.start, words.end - 2), words.end)
    first, last = kinds[words.start], kinds[words.end - 1]
    marks = np.add.reduceat(np.append(kinds == 3, 0), np.column_stack([words.start, words.end]).ravel())[::2]
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
    form = first * 5 + last + 25 * np.minimum(marks, 3) + 100 * again + 200 * np.minimum(words.end - words.start, 30)
    kinds_of = [hashes, tail + np.uint64(1), mix(form.astype(np.uint64) + np.uint64(2)), mix(again.astype(np.uint64) + np.uint64(99999))]
    feature = np.concatenate([(h >> np.uint64(46)).astype(np.int64) for h in kinds_of])
    key, count = np.unique(np.tile(text, len(kinds_of)) * ordinal.DIMENSIONS + feature, return_counts=True)
    rows = key // ordinal.DIMENSIONS
    return rows, key % ordinal.DIMENSIONS, np.sqrt(count / np.maximum(np.diff(words.first), 1)[rows])


def rate_quality(docs: DataFrame, labels: DataFrame, grade: str = "quality") -> DataFrame:
    """doc_id with expected_grade, tail_probability (of the best grade) and selected.

    labels: doc_id and a rating; higher is better. A null or empty text has no features, so its grade
    follows from the thresholds alone. Rows are never dropped.
    """
    return ordinal.grades(docs, labels, grade, form_and_words)


def keep_good(docs: DataFrame, labels: DataFrame, grade: str = "quality") -> DataFrame:
    """The rows of docs whose probability of the best grade reaches the model's cut, with all their columns."""
    graded = ordinal.grade_documents(docs, ordinal.train(docs, labels, grade, form_and_words), form_and_words)
    return graded.where("selected").select("row.*", "text").select(docs.columns)
