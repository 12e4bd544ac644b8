"""Name similarity used to resolve misspelt client names.

The score is the Ratcliff-Obershelp ratio 2M / (|a| + |b|), where M counts
the characters matched by taking the longest common block (earliest in a,
then in b) and recursing on both sides.  Python's ``difflib`` implements
exactly that when its junk heuristics are off, so the scorer is a small
vectorised pandas UDF applied only to candidate pairs that survived the
exact filters in :mod:`tendero.operators.resolve`.
"""

from __future__ import annotations

import sys
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.types import DoubleType

# Ship this module's functions with the tasks, so Python workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ratio(a: str, b: str) -> float:
    """Similarity of ``b`` (the value) to ``a`` (the master name)."""
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


@F.pandas_udf(DoubleType())
def similarity_ratio(master: pd.Series, value: pd.Series) -> pd.Series:
    """Vectorised :func:`ratio` over Arrow batches of candidate pairs."""
    return pd.Series([ratio(a, b) for a, b in zip(master, value)], dtype="float64")


def matchable(places: dict[str, int], length: int, text: str) -> int:
    """Length of the longest common subsequence of ``text`` and a string of ``length``.

    ``places`` has a bit for each place of a letter in that string.
    """
    free = everywhere = (1 << length) - 1
    for letter in text:
        if taken := free & places.get(letter, 0):
            free = (free + taken) | (free - taken)
    return length - (free & everywhere).bit_count()


def ratio_from(master: pd.Series, value: pd.Series, bar: pd.Series) -> pd.Series:
    """:func:`ratio` of each pair that may reach its ``bar``, 0 for the others.

    Matched blocks follow one another in both strings, so no more characters can match
    than the longest common subsequence has, which is far quicker to find.
    """
    seen: dict[str, dict[str, int]] = {}

    def score(a: str, b: str, least: float) -> float:
        if b not in seen:
            places = seen[b] = {}
            for i, letter in enumerate(b):
                places[letter] = places.get(letter, 0) | 1 << i
        if 2 * matchable(seen[b], len(b), a) < (least - 1e-9) * (len(a) + len(b)):
            return 0.0
        return ratio(a, b)

    return pd.Series([score(*pair) for pair in zip(master, value, bar)], dtype="float64")


def similarity_from(master: Column, value: Column, bar: Column) -> Column:
    """:func:`ratio_from` as a column, worked out once for each pair.

    Were it deterministic, a filter on it would be moved before the shuffle that deals
    out the pairs, and the ratio worked out on both sides.
    """
    return F.pandas_udf(ratio_from, DoubleType()).asNondeterministic()(master, value, bar)
