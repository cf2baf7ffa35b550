"""Text helpers: collation-aware comparison, exact rounding of means, tokens."""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-insensitive ICU collation; trailing spaces still count.
CI_AI = "UNICODE_CI_AI"

# Tokens: maximal runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def folded(col: str | Column) -> Column:
    """The column under the case- and accent-insensitive collation."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, CI_AI)


def equals_ci_ai(col: str | Column, value: str) -> Column:
    """Equality ignoring letter case and accents ('bollywood' matches 'Bollywood')."""
    return folded(col) == F.lit(value)


def contains_ci_ai(col: str | Column, needle: str) -> Column:
    """Substring test ignoring letter case and accents; NULL text gives false."""
    return F.coalesce(F.contains(folded(col), F.lit(needle)), F.lit(False))


@lru_cache
def plain_letters() -> dict[str, str]:
    """Every letter that has an accent, a stroke or a capital form, with its plain small letter."""
    plain = {}
    for char in filter(str.isalpha, map(chr, range(0x10000))):
        base, *marks = unicodedata.normalize("NFD", char)
        if not all(map(unicodedata.combining, marks)):
            continue
        name, stroke, _ = unicodedata.name(base, "").partition(" WITH ")
        if stroke and name.startswith("LATIN"):
            try:
                base = unicodedata.lookup(name)
            except KeyError:  # no such letter without the stroke
                pass
        small = base.casefold()
        if len(small) == 1 and small != char:
            plain[char] = small
    return plain


def matches_wildcards(col: str | Column, pattern: str) -> Column:
    """Whole-text wildcard match ignoring letter case, accents and strokes; NULL text gives NULL.

    ``%`` stands for any run of characters and ``_`` for one; a backslash makes either of them ordinary.
    """
    accents, letters = "[\u0300-\u036f]+", plain_letters()
    text = F.translate(F.regexp_replace(col, accents, ""), "".join(letters), "".join(letters.values()))
    wanted = re.sub(accents, "", pattern).translate(str.maketrans(letters))
    return text.like(re.sub(r"\\(?![%_])", r"\\\\", wanted))


def rounded_mean(values: Column, scale_in: int, digits: int) -> Column:
    """Exact mean of a decimal column rounded half away from zero to ``digits`` places.

    Works on integers: the sum of ``value * 10^scale_in`` and the count are exact,
    so no intermediate rounding can move a value across a .5 boundary.
    Returns NULL when the group has no non-null value.
    """
    s = F.sum((values * F.lit(10 ** scale_in)).cast("long"))
    n = F.nullif(F.count(values), F.lit(0))
    factor = 10 ** digits
    # mean * 10^digits = s * 10^(digits - scale_in) / n
    if digits >= scale_in:
        num = s * F.lit(10 ** (digits - scale_in))
        den = n
    else:
        num = s
        den = n * F.lit(10 ** (scale_in - digits))
    top = F.abs(num) * F.lit(2) + den
    bottom = den * F.lit(2)
    mag = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    scaled = F.signum(num).cast("long") * mag
    return (scaled.cast(f"decimal(20,0)") / F.lit(factor)).cast(f"decimal({digits + 3},{digits})")


def tokens(text: str | Column) -> Column:
    """Lower-cased tokens of two or more word characters, accented words kept whole."""
    c = F.col(text) if isinstance(text, str) else text
    # Lower-casing a whole text would turn a dotted capital I into two characters, and a closing sigma into another letter.
    return F.regexp_extract_all(F.lower(F.translate(c, "\u0130\u03a3", "i\u03c3")), F.lit(f"({TOKEN_PATTERN})"), 1)
