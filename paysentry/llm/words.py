"""Word and word-window expressions shared by the text operators (built-in functions only)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

ASCII_SPACE = "\t\n\x0b\x0c\r "


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; null text has no words."""
    spaced = F.coalesce(text, F.lit(""))
    for ch in ASCII_SPACE[:-1]:
        spaced = F.replace(spaced, F.lit(ch), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def window_hashes(words: Column, width: int) -> Column:
    """One 64-bit hash for each window of `width` words, in order; empty if there are fewer words."""
    def widen(acc: Column, single: Column, reach: int) -> Column:
        if reach == width:
            return acc
        return widen(F.zip_with(acc, F.slice(single, reach + 1, F.greatest(F.size(single), F.lit(1))),
                                lambda a, b: F.xxhash64(a, b)), single, reach + 1)

    def windows(single: Column) -> Column:
        return F.slice(widen(single, single, 1), 1, F.greatest(F.size(single) - (width - 1), F.lit(0)))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), windows)
