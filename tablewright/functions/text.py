"""Column expressions for parsing free text. Malformed input returns null instead of failing the job."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, any_of, as_column, holds

_WHITESPACE_PATTERN = r"(?U)\s+"
_TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"
_WORD_PATTERN = r"(?U)\S+"
# Limit the integer part to 308 digits to avoid overflowing a double.
_DECIMAL_PATTERN = r"\A-?[0-9]{1,308}(?:\.[0-9]+)?\z"


def strip_space(text: ColumnLike) -> Column:
    """Strip all leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return F.regexp_replace(as_column(text), _TRIM_PATTERN, "")


def normalize_text(text: ColumnLike) -> Column:
    """Lowercase and trim the text, collapsing runs of whitespace to single spaces."""
    return F.lower(F.trim(F.regexp_replace(as_column(text), _WHITESPACE_PATTERN, " ")))


def nullify_placeholders(value: ColumnLike, *placeholders: object) -> Column:
    """Replace the given missing-value placeholders with null."""
    value = as_column(value)
    return F.when(~value.isin(*placeholders), value)


def words(text: ColumnLike) -> Column:
    """Split the text into an array of whitespace-delimited tokens."""
    return F.regexp_extract_all(as_column(text), F.lit(_WORD_PATTERN), 0)


def first_word(text: ColumnLike) -> Column:
    """Return the first whitespace-delimited token, or an empty string if there is none."""
    return F.regexp_extract(as_column(text), _WORD_PATTERN, 0)


def split_literal(text: ColumnLike, separator: str) -> Column:
    """Split the text on a literal separator, keeping empty strings."""
    return F.split(as_column(text), re.escape(separator), -1)


def count_items(text: ColumnLike, separator: str = "\t") -> Column:
    """Count delimited items (separators plus one). An empty string counts as one item, and null returns null."""
    return F.array_size(split_literal(text, separator))


def parse_decimal(text: ColumnLike) -> Column:
    """Parse a plain decimal number: an optional minus sign, digits and an optional fractional part."""
    return F.regexp_extract(as_column(text), _DECIMAL_PATTERN, 0).try_cast("double")


def parse_money(text: ColumnLike) -> Column:
    """Parse an amount such as ``' 2 343,00 $ '``, with spaces as thousands separators and a decimal comma."""
    cleaned = F.replace(F.replace(as_column(text), F.lit("$")), F.lit(" "))
    return parse_decimal(F.replace(cleaned, F.lit(","), F.lit(".")))


def parse_leading_int(text: ColumnLike) -> Column:
    """Parse the first token as an integer of one to nine digits, e.g. ``'13 days'`` returns 13."""
    return F.regexp_extract(
        as_column(text), r"(?U)\A\s*([0-9]{1,9})(?!\S)", 1
    ).try_cast("int")


def parse_address(address: ColumnLike) -> tuple[Column, Column]:
    """Extract the country and city from the end of a postal address.

    The country is the last token and the city is the second-to-last. A country ending in ``Kingdom``
    spans two tokens and is separated from the city by a two-token postcode.
    """
    tokens = words(address)
    last, second_last, fifth_last = (
        F.try_element_at(tokens, F.lit(-position)) for position in (1, 2, 5)
    )
    is_uk = last == "Kingdom"
    country = F.when(is_uk, F.concat(second_last, F.lit(" Kingdom"))).otherwise(last)
    return country, F.when(is_uk, fifth_last).otherwise(second_last)


def parse_tags(text: ColumnLike) -> Column:
    """Parse a stringified list such as ``[' a ', ' b ']`` into an array of non-empty tags."""
    text = as_column(text)
    inner = F.substring(text, 3, F.length(text) - 4)
    return F.array_remove(
        F.transform(split_literal(inner, "', '"), lambda tag: F.trim(tag)), ""
    )


def split_and_trim(text: ColumnLike, separator: str) -> Column:
    """Split the text on a literal separator, trim each item and drop empty items."""
    return F.array_remove(F.transform(split_literal(text, separator), strip_space), "")


def try_decode_utf8(content: ColumnLike) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(as_column(content).cast("string"))


def contains_any(text: ColumnLike, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any of the keywords, ignoring case; ``%`` in a keyword is a wildcard."""
    patterns = [
        ".*".join(map(re.escape, keyword.lower().split("%"))) for keyword in keywords
    ]
    return (
        holds(F.lower(as_column(text)).rlike("(?s)" + "|".join(patterns)))
        if patterns
        else F.lit(False)
    )


@dataclass(frozen=True)
class KeywordRule:
    """A text classification rule based on phrases and acronyms.

    ``phrases`` are matched with :func:`contains_any`. Each entry in ``acronyms`` is a case-sensitive
    ``(acronym, exclusion)`` pair, which matches if the text contains the acronym but not the exclusion.
    """

    phrases: Sequence[str] = ()
    acronyms: Sequence[tuple[str, str]] = ()

    def matches(self, text: ColumnLike) -> Column:
        """Check whether the text matches this rule; false for null."""
        text = as_column(text)
        acronym_match = any_of(
            text.contains(acronym) & ~text.contains(exclusion)
            for acronym, exclusion in self.acronyms
        )
        return holds(acronym_match) | contains_any(text, self.phrases)
