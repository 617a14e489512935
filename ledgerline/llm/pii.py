"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust their score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with equal starts are listed.
BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "iban"]

# Look-behinds start a run of digits or capitals at its beginning only, which finds
# the same spans as without them and keeps long runs linear.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of an account number by country (ISO 13616); other countries' numbers may have any length.
_IBAN_LENGTHS = {country: int(length) for length, countries in {
    "15": "NO", "16": "BE", "18": "DK FI FK FO GL NL SD", "19": "MK SI", "20": "AT BA EE KZ LT LU MN XK",
    "21": "CH HR LI LV", "22": "BG BH CR DE GB GE IE ME RS VA", "23": "AE GI IL IQ OM SO TL",
    "24": "AD CZ ES MD PK RO SA SE SK TN VG", "25": "LY PT ST", "26": "IS TR", "27": "BI DJ FR GR IT MC MR SM",
    "28": "AL AZ BY CY DO GT HN HU LB NI PL SV", "29": "BR EG PS QA UA", "30": "JO KW MU YE", "31": "MT SC",
    "32": "LC", "33": "RU"}.items() for country in countries.split()}

_DIGITS = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

#: Words that make a kind likelier when they stand shortly before a span.
CONTEXT = {
    "email": {"mail", "email", "e-mail", "contact", "address"},
    "ip": {"ip", "host", "server", "address", "login"},
    "card": {"card", "visa", "mastercard", "credit", "debit", "payment"},
    "phone": {"phone", "call", "tel", "telephone", "mobile", "fax"},
    "iban": {"iban", "account", "bank", "transfer", "sepa"},
}
#: Score of a confirmed span without context, and what a context word adds.
_CONFIRMED = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8}
_BONUS, _WINDOW = 0.1, 40


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an account number passes the checksum of ISO 13616."""
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, looking around each at sign only."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and _local_char(text[begin - 1]):
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            yield begin, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _local_char(c: str) -> bool:
    return c.isascii() and (c.isalnum() or c in "._%+-")


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that do not overlap; the words after a number may look like more of its groups."""
    m = _IBAN.search(text)
    while m:
        start, end = m.span()
        while end > start and not _is_account(text[start:end]):
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end
        m = _IBAN.search(text, max(end, start + 1))


def _is_account(span: str) -> bool:
    size = len(span.replace(" ", ""))
    return 15 <= size <= 34 and size == _IBAN_LENGTHS.get(span[:2], size) and mod_97(span)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of each kind that their patterns find and their checks confirm."""
    for start, end in _emails(text):
        yield "email", start, end
    if not _DIGITS.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start() and 14 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end


def find_spans(text: str | None) -> list[Span]:
    """All confirmed spans by start, then kind; offsets count code points, ends are exclusive."""
    spans = []
    for kind, start, end in _proposed(text or ""):
        before = re.findall(r"[\w-]+", text[max(0, start - _WINDOW): start].lower())
        score = _CONFIRMED[kind] + _BONUS * (not CONTEXT[kind].isdisjoint(before))
        spans.append(Span(kind, start, end, round(score, 2)))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def mask(text: str | None) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    if text is None:
        return None
    out, done = [], 0
    for span in find_spans(text):
        if span.start >= done:
            out += [text[done: span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join(out) + text[done:]


def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("score", pa.float64())]))
    return pa.array([[s._asdict() for s in find_spans(t.as_py())] for t in texts], kind)


def _masked(texts: pa.Array) -> pa.Array:
    return pa.array([mask(t.as_py()) for t in texts], pa.string())


def spans(text: str | Column) -> Column:
    """Personal data of a text column as an array of (kind, start, end, score); null and empty texts have none."""
    found = F.arrow_udf(_spans, "array<struct<kind:string,start:int,end:int,score:double>>")
    return found.asNondeterministic()(text)  # evaluated once per row even where used often


def masked(text: str | Column) -> Column:
    """A text column with its personal data masked; null stays null."""
    return F.arrow_udf(_masked, "string")(text)


def report(docs: DataFrame) -> DataFrame:
    """Count the personal data of every document and list where it stands.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``
    (digest of the spans of these four kinds), ``spans`` (those of all kinds),
    each span as kind:start:end and all joined by commas, and ``scores`` (how sure
    each of ``spans`` is, from 0 to 1, higher with a context word before it).  A
    null text counts as empty; every row is reported, repeated or not; further
    columns are left out.
    """
    found = docs.select("doc_id", spans("text").alias("_spans"))
    listed = lambda wanted: F.array_join(F.transform(wanted, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("_spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(count(kind) for kind in BASE_KINDS),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("_spans")).alias("spans"), F.col("_spans.score").alias("scores"))
