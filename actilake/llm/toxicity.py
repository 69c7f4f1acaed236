"""Toxicity: expected severity of documents from the words that occur in them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actilake.llm import ordinal
from actilake.llm.words import ALPHANUMERIC, Words

STEM_BYTES = (4, 5)


def stems_and_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words and word beginnings occur in a text, letters only and in lower case; each counts once."""
    words = Words([words.data.tobytes()[a : b - 1] for a, b in zip(words.text_start, words.text_start[1:])], ALPHANUMERIC, lower=True)
    stems = [words.hashes(words.start, np.minimum(words.start + n, words.end)) for n in STEM_BYTES]
    feature = np.concatenate([(h >> np.uint64(46)).astype(np.int64) for h in (words.hashes(), *stems)])
    key = np.unique(np.tile(words.text_of_word(), 1 + len(stems)) * ordinal.DIMENSIONS + feature)
    return key // ordinal.DIMENSIONS, key % ordinal.DIMENSIONS, np.ones(len(key))


def rate_toxicity(docs: DataFrame, labels: DataFrame, grade: str = "toxic") -> DataFrame:
    """doc_id with expected_grade (severity), tail_probability (of the worst grade) and selected (toxic).

    labels: doc_id and a severity; 0 is harmless, higher is worse. A null or empty text has no features, so its severity
    follows from the thresholds alone. Rows are never dropped. Without labels, or with harmless ones only, nothing is known
    to be toxic, so no row is selected.
    """
    graded = ordinal.grades(docs, labels, grade, stems_and_words)
    known = F.col("expected_grade") > 0
    return graded.withColumns({"tail_probability": F.when(known, F.col("tail_probability")).otherwise(0.0), "selected": known & F.col("selected")})
