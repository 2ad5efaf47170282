"""Column expressions that tokenize text in the JVM. Null text is treated as having no words."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    concat,
    flatten,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    transform,
    translate,
    when,
    zip_with,
)

# Regex character ranges for ASCII whitespace and for all non-alphanumeric ASCII characters.
SPACE_RANGES = r"\x20\x09-\x0D"
SEPARATOR_RANGES = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def split_on_whitespace(text: str | Column) -> Column:
    """Split ``text`` on ASCII whitespace without normalising the tokens."""
    return regexp_extract_all(_null_to_empty(text), lit(f"[^{SPACE_RANGES}]+"), 0)


def split_normalized_words(text: str | Column) -> Column:
    """Split ``text`` into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    normalized = translate(
        _null_to_empty(text),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def count_normalized_words(text: str | Column) -> Column:
    """Count the words ``split_normalized_words`` would return, without the cost of normalising them."""
    return regexp_count(_null_to_empty(text), lit(r"[a-zA-Z0-9\x80-\x{10FFFF}]+")).cast(
        "long"
    )


def remove_spans(text: Column, spans: Column, separators: str) -> Column:
    """Remove the words in ``spans`` and their trailing ``separators``. Spans must be sorted and disjoint."""

    def exclude_spans(tokens: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(tokens))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
            )
        )

    words_with_separators = regexp_extract_all(
        text, lit(f"[^{separators}]+[{separators}]*"), 0
    )
    # Wrap the words in a single-element array so the text is tokenized once rather than once per span.
    remaining_words = transform(array(words_with_separators), exclude_spans)[0]
    cleaned_text = concat(
        regexp_extract(text, f"^[{separators}]*", 0), array_join(remaining_words, "")
    )
    return when(size(spans) > 0, cleaned_text).otherwise(text)


def _null_to_empty(text: str | Column) -> Column:
    return coalesce(text, lit(""))
