"""Column expressions over text, relation paths and token arrays.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 21 punctuation marks that the tokenizer turns into spaces.
TOKEN_MARKS = '!"#$%&()*+,-./:;<=>?@'

# White space that text normalisation collapses: space, tab, CR, LF, no-break space.
WHITE_SPACE_CLASS = "[ \\t\\r\\n\\u00a0]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def simple_lower(text: Column | str) -> Column:
    """Per-character (simple) lower case.

    Spark's ``lower`` applies two context or length changing mappings, capital
    I with dot to 'i' plus a combining dot and capital sigma to final sigma at
    a word end; mapping those two letters first gives the one-to-one result.
    """
    return F.lower(F.translate(_c(text), "\u0130\u03a3", "i\u03c3"))


def tokenize(text: Column | str) -> Column:
    """Lower-case, turn each mark into a space, split on the space character, drop empties.

    Tabs, newlines, apostrophes, brackets and underscores stay inside tokens.
    A null text gives null; a text of only marks gives an empty array.
    """
    marks_to_spaces = F.translate(simple_lower(text), TOKEN_MARKS, " " * len(TOKEN_MARKS))
    return F.array_remove(F.split(marks_to_spaces, " "), "")


def pair_text(head_text: Column | str, tail_text: Column | str) -> Column:
    """Head text, one space, tail text; null when either side is null."""
    return F.concat(_c(head_text), F.lit(" "), _c(tail_text))


def path_element(relation: Column | str) -> Column:
    """Element 1 of the relation split on '/': '/a/b' gives 'a', 'a/b' gives 'b', 'plain' gives null."""
    return F.get(F.split(_c(relation), "/"), 1)


def relation_domain(relation: Column | str) -> Column:
    """Text between the first and second '/' of a relation path; null without two slashes."""
    rel = _c(relation)
    return F.when(rel.rlike("^[^/]*/[^/]*/"), F.regexp_extract(rel, "^[^/]*/([^/]*)/", 1))


def normalize_space(text: Column | str) -> Column:
    """Collapse every run of white space into one space and trim the ends."""
    collapsed = F.regexp_replace(_c(text), WHITE_SPACE_CLASS + "+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def trim_white(value: Column | str) -> Column:
    """Trim leading and trailing space, tab, CR and LF."""
    return F.regexp_replace(_c(value), "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$", "")


def pad_left(ids: Column | str, n: int = 128) -> Column:
    """Zeros on the left up to ``n`` ids; when longer keep only the last ``n``."""
    padded = F.concat(F.array_repeat(F.lit(0), n), _c(ids))
    return F.slice(padded, -n, n)


def argmax(values: Column | str) -> Column:
    """Zero-based index of the largest value; the first wins a tie."""
    arr = _c(values)
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")
