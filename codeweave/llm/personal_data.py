"""Personal data in texts, with Spark's own functions only.

Regular expressions propose spans, checks on their digits confirm them, and words
nearby raise or lower their score.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import count_kind, of_kinds, spans_text

KINDS = ("email", "ip", "card", "phone", "iban")

# The patterns match the same spans as their plain forms, but never try a second start
# inside a run that failed, so long runs of letters or digits stay linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Score without context, and words nearby that speak for the kind.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8}
CONTEXT = {
    "email": "mail|contact|kontakt|correo|courriel",
    "ip": r"\bip\b|address|server|host|login",
    "card": "card|visa|credit|karte|tarjeta|carte",
    "phone": r"phone|\btel|call|mobil|fax|tel[eé]fono",
    "iban": "iban|account|bank|konto|cuenta|compte",
}
AGAINST = r"version|example|sample|isbn|order|serial"
NEAR = 40  # characters on either side
_RUN = 256  # matches whose positions are summed up together
_PIECE = 1024  # characters; words nearby are looked up in pieces of the text, as finding a place in all of it takes longer the later it is


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(value: Column) -> Column:
    """Remainder of an account number by the rule of ISO 13616 (letters count from 10)."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    numbers = F.transform(F.split(turned, ""), lambda c: F.conv(c, 36, 10))
    parts = F.regexp_extract_all(F.array_join(numbers, ""), F.lit("[0-9]{1,7}"), 0)
    return F.aggregate(parts, F.lit(0).cast("long"),
                       lambda rest, part: (rest * F.pow(F.lit(10.0), F.length(part)).cast("long") + part.cast("long")) % 97)


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return digits.between(9, 15)
    if kind == "iban":
        return _mod97(value) == 1
    return F.lit(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _placed(lengths: Column) -> Column:
    """Matches ``(start, value)`` from ``(gap, value)``: positions within short runs, then those of the runs."""
    matches = "array<struct<start:int,value:string>>"

    def run(part: Column) -> Column:
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(matches).alias("done"))
        return F.aggregate(part, empty, lambda acc, m: F.struct(
            (acc["at"] + m["gap"] + F.length(m["value"])).alias("at"),
            F.concat(acc["done"], F.array(F.struct((acc["at"] + m["gap"]).alias("start"), m["value"].alias("value")))).alias("done")))

    def joined(runs: Column) -> Column:
        offsets = F.aggregate(runs, F.array(F.lit(0)), lambda acc, r: F.concat(acc, F.array(F.element_at(acc, -1) + r["at"])))
        return F.flatten(F.zip_with(runs, F.slice(offsets, F.lit(1), F.size(runs)), lambda r, offset: F.transform(
            r["done"], lambda m: F.struct((offset + m["start"]).alias("start"), m["value"].alias("value")))))

    return _once(lengths, lambda all_of: _once(
        F.transform(F.sequence(F.lit(1), F.size(all_of), F.lit(_RUN)), lambda i: run(F.slice(all_of, i, F.lit(_RUN)))), joined))


def _spans(text: Column, matches: Column, kind: str) -> Column:
    """Confirmed matches with their positions: pieces between matches and matches alternate."""
    gaps = F.split(text, PATTERNS[kind], -1)
    lengths = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches,
                         lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))

    def scored(m: Column, pieces: Column) -> Column:
        def part(start: Column, length: Column) -> Column:
            at = F.floor(start / _PIECE).cast("int")
            both = F.concat(F.coalesce(F.get(pieces, at), F.lit("")), F.coalesce(F.get(pieces, at + 1), F.lit("")))
            return F.substring(both, start % _PIECE + 1, length)

        end = m["start"] + F.length(m["value"])
        around = F.lower(F.concat_ws(" ", part(F.greatest(m["start"] - NEAR, F.lit(0)), F.least(m["start"], F.lit(NEAR))), part(end, F.lit(NEAR))))
        score = (F.lit(SCORES[kind]) + F.when(around.rlike(CONTEXT[kind]), 0.2).otherwise(0.0)
                 - F.when(around.rlike(AGAINST), 0.3).otherwise(0.0))
        return F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("place"), F.lit(kind).alias("kind"),
                        end.alias("end"), F.least(F.round(score, 2), F.lit(1.0)).alias("score"))

    confirmed = F.filter(_placed(lengths), lambda m: _confirmed(kind, m["value"]))
    return _once(pieces, lambda parts: F.transform(confirmed, lambda m: scored(m, parts)))


def personal_spans(docs: DataFrame, text_col: str = "text", into: str = "personal_spans") -> DataFrame:
    """``docs`` with an array of the personal-data spans of each text (empty for null texts).

    Kinds are e-mail and IP addresses, payment cards (Luhn), phone numbers and bank
    accounts (mod 97).  A proposed span that its check refuses is dropped and not
    searched again.  Scores run up to 1; context never drops a span.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = {k: f"_{into}_{k}" for k in KINDS}
    proposed = docs.withColumns({names[k]: F.regexp_extract_all(text, F.lit(PATTERNS[k]), 0) for k in KINDS})
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int,score:double>>")
    return proposed.withColumn(into, F.concat(*[
        F.when(F.size(names[k]) > 0, _spans(text, F.col(names[k]), k)).otherwise(none) for k in KINDS])).drop(*names.values())


def scan_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data per document: the id, counts of e-mail, IP, card and phone spans,
    ``base_sha256`` over those spans and ``spans``, all spans as text.  One row per input row."""
    found = personal_spans(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), into="found")
    return found.select(
        F.col("id").alias(id_col), *[count_kind(F.col("found"), k).alias(f"n_{k}") for k in KINDS[:4]],
        F.sha2(spans_text(of_kinds(F.col("found"), KINDS[:4])), 256).alias("base_sha256"),
        spans_text(F.col("found")).alias("spans"))
