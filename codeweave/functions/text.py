"""Native string expressions: trimming, accent stripping, normalization, tokens.

Spark has no Unicode normalization function.  Accent stripping is therefore a
``translate`` table derived from :mod:`unicodedata` (NFKD, then combining marks
dropped) for every character that maps to one or zero characters, plus native
replacements, evaluated only on rows that need them, for the characters that expand
to several.  Hangul syllables follow from their arithmetic composition.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..domain import CODE_PATTERN

# Word characters as Python's Unicode ``\w`` sees them (Java's ``\w`` is ASCII only).
WORD = r"[\p{L}\p{N}_]"
NON_WORD_NON_SPACE = r"[^\p{L}\p{N}_\s]"


def _strip(ch: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))


# Every Hangul syllable, in order: 19 leads x 21 vowels x 28 tails, the first tail being none.
HANGUL = "".join(map(chr, range(0xAC00, 0xAC00 + 19 * 21 * 28)))
LEADS, VOWELS, TAILS = ("".join(map(chr, range(first, first + n))) for first, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))


def _syllable(ch: Column) -> Column:
    """Letters of a Hangul syllable."""
    i = F.ascii(ch) - ord(HANGUL[0])
    lead, vowel, tail = F.floor(i / 588), F.floor(i % 588 / 28), i % 28
    return F.concat(F.substr(F.lit(LEADS), lead.cast("int") + 1, F.lit(1)), F.substr(F.lit(VOWELS), vowel.cast("int") + 1, F.lit(1)),
                    F.when(tail > 0, F.substr(F.lit(TAILS), tail.cast("int"), F.lit(1))).otherwise(""))


@lru_cache(maxsize=1)
def accent_tables() -> tuple[str, str, str, tuple[tuple[str, str], ...]]:
    """(match, replace, deletions, expansions) for accent stripping."""
    src, dst, dele = [], [], []
    multi = []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF or chr(cp) in HANGUL:
            continue
        c = chr(cp)
        d = _strip(c)
        if d == c:
            continue
        if len(d) == 1:
            src.append(c)
            dst.append(d)
        elif not d:
            dele.append(c)
        else:
            multi.append((c, d))
    return "".join(src), "".join(dst), "".join(dele), tuple(multi)


def strip_accents(col: Column) -> Column:
    """NFKD decomposition with combining marks removed.

    One-to-one and deleted characters go through a single ``translate``.  The
    characters that expand to several (ligatures, fractions, enclosed
    numbers) are looked up, per character, in a constant map, and only on rows
    that contain one of them.
    """
    src, dst, dele, multi = accent_tables()
    out = F.translate(col, src + dele, dst)
    expansions = F.create_map(*[F.lit(x) for pair in multi for x in pair])
    expanded = F.array_join(F.transform(F.split(out, ""),
                                        lambda ch: F.when(ch.between(HANGUL[0], HANGUL[-1]), _syllable(ch))
                                        .otherwise(F.coalesce(F.try_element_at(expansions, ch), ch))), "")
    # A row needs the lookup when deleting the expanding characters shortens it.
    has_multi = F.length(F.translate(out, "".join(c for c, _ in multi) + HANGUL, "")) < F.length(out)
    return F.when(has_multi, expanded).otherwise(out)


# Every character Python's str.isspace() accepts; Spark's plain trim drops only spaces.
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (no regex)."""
    return F.btrim(col, F.lit(WHITESPACE))


def collapse_ws(col: Column) -> Column:
    """Trim and turn every inner white-space run into one space."""
    return trim_ws(F.regexp_replace(col, r"(?U)\s+", " "))


def normalize_label(col: Column) -> Column:
    """Description form: accents stripped, trimmed, inner spaces collapsed, case kept."""
    return collapse_ws(strip_accents(col))


def normalize_sentence(col: Column) -> Column:
    """Matching form of a sentence: accent-free, lower case, punctuation as spaces.

    A null sentence becomes the empty string.
    """
    s = F.lower(strip_accents(F.coalesce(col, F.lit(""))))
    s = F.regexp_replace(s, NON_WORD_NON_SPACE, " ")
    return collapse_ws(s)


def normalize_question(col: Column) -> Column:
    """Question key: trimmed, lower case, inner white space collapsed."""
    return collapse_ws(F.lower(col))


def clean_code(col: Column) -> Column:
    """Trimmed, upper-cased code."""
    return F.upper(trim_ws(col))


def is_valid_code(col: Column, pattern: str = CODE_PATTERN) -> Column:
    """True when the (already cleaned) code is in the domain; null codes are invalid."""
    return F.coalesce(col.rlike(pattern), F.lit(False))


def word_terms(col: Column) -> Column:
    """Lower-cased runs of two or more word characters, accents kept."""
    return F.regexp_extract_all(F.lower(col), F.lit(WORD + "{2,}"), 0)


def word_pieces(col: Column) -> Column:
    """Lower-cased pieces between runs of non-word characters, empties dropped."""
    return F.filter(F.split(F.lower(col), r"[^\p{L}\p{N}_]+"), lambda x: x != "")


def with_bigrams(tokens: Column) -> Column:
    """Tokens followed by the bigrams of adjacent tokens, joined by one space."""
    bigrams = F.zip_with(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))),
        F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    return F.concat(tokens, F.when(F.size(tokens) > 1, bigrams).otherwise(F.array().cast("array<string>")))
