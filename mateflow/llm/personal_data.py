"""Personal data in documents: patterns propose spans, checksums confirm them, nearby words weigh in.

Each kind of data has a pattern, a test that a match must pass, and context words. A match after one of its
context words scores higher, and kinds whose pattern alone proves little are kept only then. Positions are
counted in code points: the pieces of text between the matches and the matches themselves are measured in
turn, so one pass finds all matches and one more their places.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start: int, end: int, score: double>"
CONTEXT_CHARS = 40
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _card(shortest: int, longest: int) -> Callable[[Column], Column]:
    """A number of that many digits whose Luhn checksum is right."""
    return lambda m: F.length(_digits(m)).between(shortest, longest) & F.call_function("luhn_check", _digits(m))


def _iban(match: Column) -> Column:
    """The account number, read as one number with its first four characters last, leaves 1 modulo 97."""
    compact = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, 5, 34), F.substring(compact, 1, 4))
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    step = lambda rest, c: (rest * F.when(c >= "A", 100).otherwise(10) + value(c)) % 97
    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), step) == 1


def _value(match: Column) -> Column:
    """What stands after the first colon or equals sign."""
    return F.regexp_replace(match, "^[^:=]*[:=]", "")


@dataclass(frozen=True)
class Kind:
    """``sign``: a character that every match contains, so that texts without it are passed over quickly."""
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    context: str
    sign: str = ""
    needs_context: bool = False


# Possessive repetitions (++) match the same spans as greedy ones here, without ever going back: the
# character that must follow is never one that the repetition takes. An address's local part begins where
# such characters begin, or right after the last match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
NUMBER = r"[0-9](?:[\x20-]?[0-9])++"

BASE_KINDS = [
    Kind("email", EMAIL, lambda m: F.lit(True), "mail|contact|write to", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), "ip|host|server|address", "."),
    Kind("card", NUMBER, _card(16, 19), "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15), "phone|tel|call|mobile|fax", "+"),
]

MORE_KINDS = [
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
         _iban, "iban|account|bank|transfer"),
    # A value that is given to a name like api_key or password. It must mix letters with digits, as generated secrets do.
    Kind("secret", r"(?i)(?<![a-z])(?:api|access|secret|private|auth)?[_-]?(?:key|token|secret|passw(?:or)?d|pwd)[\"']?\s?[:=]\s?[\"']?[a-z0-9+/_.~!@#$%^&*-]{8,}+",
         lambda m: _value(m).rlike("[0-9]") & _value(m).rlike("[A-Za-z]"), "login|credential|config|secret"),
    # Forms in which well-known services issue keys, and the first line of a private key.
    Kind("key", r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9_-]{20,}+|xox[abprs]-[A-Za-z0-9-]{10,}+"
         r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----)", lambda m: F.lit(True), "key|token|secret"),
    Kind("short_card", NUMBER, _card(13, 15), "card|visa|amex|credit|payment", needs_context=True),
]


def find_spans(text: Column, kind: Kind) -> Column:
    """All valid matches of a kind, leftmost first and without overlaps, as an array of ``SPAN``."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    before = F.slice(F.split(text, kind.pattern, -1), 1, F.size(found))
    in_turn = F.zip_with(before, found, lambda b, m: F.struct(b.alias("before"), m.alias("match")))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["before"])
        end = start + F.length(piece["match"])
        near = F.substring(piece["before"], -CONTEXT_CHARS, CONTEXT_CHARS).rlike(rf"(?i)\b(?:{kind.context})")
        span = F.struct(start.alias("start"), end.alias("end"), F.when(near, 1.0).otherwise(0.7).alias("score"))
        valid = kind.valid(piece["match"]) & near if kind.needs_context else kind.valid(piece["match"])
        return F.struct(end.alias("at"), F.when(valid, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    spans = F.aggregate(in_turn, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(F.contains(text, F.lit(kind.sign)), spans).otherwise(none) if kind.sign else spans


def find_personal_data(docs: DataFrame, kinds: list[Kind] | None = None) -> DataFrame:
    """``doc_id`` and one array of spans for each kind, named after it: ``start``, ``end`` (exclusive), ``score``.

    Null and empty texts have no spans. Every row gives one row, repeated rows too; nothing is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", *[find_spans(text, k).alias(k.name) for k in kinds or BASE_KINDS + MORE_KINDS])


def _listed(names: list[str]) -> Column:
    """All spans as ``kind:start:end``, kind by kind, joined by commas."""
    def of(name: str) -> Column:
        return F.transform(name, lambda s: F.concat_ws(":", F.lit(name), s["start"], s["end"]))
    return F.array_join(F.concat(*map(of, names)), ",")


def summarize_personal_data(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of them, all spans as text, and their number."""
    base, more = [k.name for k in BASE_KINDS], [k.name for k in MORE_KINDS]
    return find_personal_data(docs).select(
        "doc_id", *[F.size(n).cast("bigint").alias(f"n_{n}") for n in base],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(base + more).alias("spans"),
        sum((F.size(n) for n in base + more), F.lit(0)).cast("bigint").alias("n_spans"))
