"""Unicode-aware normalization of manually entered labels."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    when,
)

from freightstar.rules import REGION_SPELLINGS

# The lookbehind keeps matching linear on long runs of internal whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_WORD_OR_SEPARATOR_PATTERN = (
    r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]++"
    r"|[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]++"
)

# Map accented Latin letters to their ASCII base letters using NFD decomposition.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def strip(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; ``trim`` misses tabs and non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def title_case(text: Column | str) -> Column:
    """Title-case each run of cased letters; ``initcap`` only splits words on spaces."""
    tokens = regexp_extract_all(text, lit(_WORD_OR_SEPARATOR_PATTERN), 0)
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def fold(label: Column | str) -> Column:
    """Lowercase a label and remove accents and non-alphanumeric characters.

    Falls back to the original label if the result is empty.
    """
    alphanumeric = regexp_replace(
        lower(label), r"[^\p{L}\p{M}\p{N}]|[\u0300-\u036f]", ""
    )
    folded = translate(
        alphanumeric,
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    return coalesce(nullif(folded, lit("")), label)


def normalize_region(label: Column | str) -> Column:
    """Map a label to its sales region or null, ignoring case and surrounding whitespace."""
    normalized = lower(strip(label))
    return coalesce(
        *(
            when(
                normalized.isin(sorted({spelling.lower() for spelling in spellings})),
                region,
            )
            for region, spellings in REGION_SPELLINGS.items()
        )
    )


def standard_region(label: Column | str) -> Column:
    """Return the canonical sales region name, falling back to the title-cased label."""
    return coalesce(normalize_region(label), title_case(lower(strip(label))))
