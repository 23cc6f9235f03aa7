"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Kinds: ``email``, ``ip`` (four parts up to 255), ``card`` (14 to 19 digits with
a valid Luhn sum), ``phone`` (international, 10 to 15 digits), ``iban`` (account
numbers whose remainder modulo 97 is 1) and ``local_phone`` (national numbers,
reported only when a word near them speaks of a telephone). The first four are
found leftmost first without overlap within their kind; a proposed span that
fails its check is dropped.

NULL texts count as empty and give no spans. Offsets count code points, the end
is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlight.llm.blocks import in_small_batches

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.4}
CONTEXT_BONUS = 0.2
CONTEXT_CHARS = 40
MIN_SCORE = 0.5
CONTEXT = {
    "email": r"mail|contact|write|reply",
    "ip": r"\bip\b|address|host|server|client",
    "card": r"card|visa|credit|debit|payment|karte|carte|tarjeta",
    "phone": r"phone|tel|call|mobile|fax|sms",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "local_phone": r"phone|\btel|call|mobile|\bfax|\bsms",
}

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Runs are matched possessively and numbers start where a run of digits starts, so
# that long runs without a match take linear time. Neither changes what matches.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
NOT_DIGIT = re.compile(r"[^0-9]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses: from each @ sign, the name to its left and the domain to its right."""
    left, at = 0, text.find("@")
    while at >= 0:
        start = left + len(text[left:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        left = domain.end() if domain else at + 1
        at = text.find("@", left)


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number, its first four characters moved to the end, leaves 1 modulo 97."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that match a pattern and pass the check of their kind."""
    if "@" in text:
        for start, end in emails(text):
            yield "email", start, end
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                yield "phone", m.start(), m.end()
    for m in IBAN.finditer(text):
        if mod97(m[0]):
            yield "iban", m.start(), m.end()
    for m in LOCAL_PHONE.finditer(text):
        yield "local_phone", m.start(), m.end()


ANY_MARK = re.compile(r"[0-9@]")
CONTEXT_PATTERN = {kind: re.compile(words, re.IGNORECASE) for kind, words in CONTEXT.items()}


def find_spans(text: str) -> list[dict]:
    """Confirmed spans of one text, ordered by start and kind."""
    if not ANY_MARK.search(text):
        return []
    found = []
    for kind, start, end in proposals(text):
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        score = BASE_SCORE[kind] + (CONTEXT_BONUS if CONTEXT_PATTERN[kind].search(near) else 0.0)
        if score >= MIN_SCORE:
            found.append({"kind": kind, "start": start, "end": end, "score": min(score, 1.0)})
    return sorted(found, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def pii_spans(texts: pd.Series) -> pd.Series:
    return pd.Series([find_spans(text or "") for text in texts], dtype=object)


def redact(text: str) -> str:
    """The text with each run of overlapping spans replaced by the kind of its first, as in ``[EMAIL]``."""
    parts, at = [], 0
    for span in find_spans(text):
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join(parts) + text[at:] if parts else text


def redacted(texts: pd.Series) -> pd.Series:
    return texts.map(redact, na_action="ignore")


def find_pii(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pii``: an array of (kind, start, end, score)."""
    spans = F.pandas_udf(pii_spans, "array<struct<kind: string, start: int, end: int, score: double>>")
    return in_small_batches(docs).withColumn("pii", spans("text"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and ``n_chars`` counted anew. NULL stays NULL."""
    text = F.pandas_udf(redacted, "string")("text")
    return in_small_batches(docs).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
