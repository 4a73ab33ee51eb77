"""Column expressions for text processing that run entirely in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    greatest,
    lit,
    regexp_count,
    size,
    split,
    transform,
    translate,
)

_SEPARATORS = "".join(chr(byte) for byte in range(128) if not chr(byte).isalnum())
# List characters individually: Java regex uses a lookup table for them but tests ranges one by one.
_ALPHANUMERIC_WORD = (
    "[^" + "".join(rf"\x{ord(char):02x}" for char in _SEPARATORS) + "]+"
)


def alphanumeric_words(text: Column) -> Column:
    """Tokenise into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    spaces = " " * len(_SEPARATORS)
    normalised = translate(
        text, string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + spaces
    )
    return array_remove(split(normalised, " "), "")


def count_alphanumeric_words(text: Column) -> Column:
    return regexp_count(text, lit(_ALPHANUMERIC_WORD)).cast("long")


def count_whitespace_words(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+")).cast("long")


def word_ngrams(words: Column, width: int) -> Column:
    """Return all n-grams of `width` consecutive array elements, each as a struct."""
    num_ngrams = greatest(size(words) - width + 1, lit(0))
    return arrays_zip(
        *(F.slice(words, offset + 1, num_ngrams) for offset in range(width))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would re-evaluate it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
