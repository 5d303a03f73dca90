"""Multi-pattern substring search: which of many terms occur in a text.

Testing hundreds of terms one ``contains`` at a time costs terms x text
length per row.  An Aho-Corasick automaton (pyahocorasick) finds every
occurrence of every term in one pass over the text.  The automaton is built
once per Python worker and reused for every Arrow batch of the task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

try:
    import ahocorasick
except ImportError:
    ahocorasick = None

_AUTOMATA: dict[tuple[str, ...], object] = {}


def _automaton(terms: tuple[str, ...]):
    found = _AUTOMATA.get(terms)
    if found is None:
        found = ahocorasick.Automaton()
        for i, t in enumerate(terms):
            found.add_word(t, i)
        found.make_automaton()
        _AUTOMATA.clear()
        _AUTOMATA[terms] = found
    return found


def first_found(text: Column, patterns: dict[int, str]) -> Column:
    """The lowest number whose pattern occurs in ``text``; NULL if none does or the text is NULL.

    An empty pattern occurs in every text.
    """
    lowest: dict[str, int] = {}
    for i in sorted(patterns):
        lowest.setdefault(patterns[i], i)
    always = lowest.pop("", None)
    key = tuple(sorted(lowest, key=lowest.get))
    numbers = [lowest[k] for k in key]

    @F.pandas_udf(T.IntegerType())
    def find(texts: pd.Series) -> pd.Series:
        automaton = _automaton(key) if key and ahocorasick is not None else None
        out = []
        for s in texts:
            if s is None:
                out.append(None)
                continue
            if automaton is not None:
                at = min((i for _, i in automaton.iter(s)), default=None) if s else None
            else:
                at = next((i for i, k in enumerate(key) if k in s), None)
            found = [n for n in (always, None if at is None else numbers[at]) if n is not None]
            out.append(min(found) if found else None)
        return pd.Series(out, dtype="Int32")

    return find(text)


def all_found(text: Column, patterns: dict[int, str]) -> Column:
    """ARRAY<INT> of all numbers whose pattern occurs in ``text``, ascending; none for a NULL text.

    An empty pattern occurs in every text.
    """
    numbers: dict[str, list[int]] = {}
    for i, pattern in patterns.items():
        numbers.setdefault(pattern, []).append(i)
    always = numbers.pop("", [])
    key = tuple(numbers)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def find(texts: pd.Series) -> pd.Series:
        automaton = _automaton(key) if key and ahocorasick is not None else None
        out = []
        for s in texts:
            if s is None:
                out.append([])
                continue
            found = {key[i] for _, i in automaton.iter(s)} if automaton is not None and s else {k for k in key if k in s}
            out.append(sorted([*always, *(n for k in found for n in numbers[k])]))
        return pd.Series(out)

    return find(text)


def terms_found(text: Column, terms: list[str]) -> Column:
    """ARRAY<STRING> of the ``terms`` occurring in ``text`` as substrings, in term order.

    ``text`` is compared as given (lower-case it first for case-insensitive
    matching); NULL text finds nothing.  Falls back to one ``contains`` per
    term when pyahocorasick is not installed.
    """
    if not terms:
        return F.array().cast("array<string>")
    if ahocorasick is None:
        arr = F.array(*[F.lit(t) for t in terms])
        return F.filter(arr, lambda t: F.coalesce(text.contains(t), F.lit(False)))
    key = tuple(terms)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def find(texts: pd.Series) -> pd.Series:
        auto = _automaton(key)
        out = []
        for s in texts:
            if s is None or not s:
                out.append([])
                continue
            hit = {idx for _, idx in auto.iter(s)}
            out.append([key[i] for i in sorted(hit)])
        return pd.Series(out)

    return find(text)
