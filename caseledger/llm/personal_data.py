r"""Personal data and secrets in texts, also where they are disguised.

Five kinds are found as written: e-mail addresses, IP addresses, payment card numbers that
pass the Luhn check, international phone numbers, and secrets (passwords, tokens and keys
that a text assigns to such a name, private key blocks).  Then transducers rewrite disguises
while keeping, for every character written, the source characters it stands for:

* characters that don't show (zero-width ones, soft hyphens) vanish,
* look-alike letters (Cyrillic, Greek, full-width, mathematical) and the digits of other
  scripts become ASCII,
* spelled digits become digits in runs of at least ``MIN_SPELLED``, and in shorter runs beside
  digits, a plus sign or other spelled digits, with nothing but phone punctuation between,
  and a spelled plus before them becomes ``+``,
* ``[at]``, ``(dot)`` and the like, their HTML references, and `` at ... dot ... `` in words,
  become ``@`` and ``.``.

The same detectors read the rewritten text, and spans that contain a rewritten place are
mapped back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from caseledger.llm.texts import per_text

KINDS = ("email", "ip", "card", "phone", "secret")
MIN_SPELLED = 4

# Cyrillic and Greek letters drawn like Latin ones, and the Latin ones.
LOOKALIKES = dict(
    zip(
        "абвгеѕіјкмнорстухАВЕЅІЈКМНОРСТУХαβεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
        "aбbгesijkmhopctyxABESIJKMHOPCTYXaβeikvoptuxABEZHIKMNOPTYX",
        strict=True,
    )
)
DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060-\u2064\ufeff]+")
# Greek, Cyrillic, full-width and mathematical characters, and all digits but ASCII ones.
FOREIGN = re.compile(r"[Ͱ-ӿ！-～\U0001d400-\U0001d7ff]|[^\D0-9]")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats and the look-behind keep long runs linear and change no match.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A name for secrets, a sign of assignment, and a value: in quotes, or a word with letters and digits.
SECRET = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credential|(?:api|access|auth|private|encryption)[ _-]?key)s?[A-Za-z_]{0,20}+"""
    r"""["']?\s{0,4}+(?:=>|:=|[=:])\s{0,4}+"""
    r"""(?:(["'])(?P<quoted>[^\s"']{8,}+)\1|(?P<bare>[A-Za-z0-9_+/=.~!@#$%^&*-]{8,}+)(?P<call>[("'\[]?))""",
    re.IGNORECASE,
)
# One of these stands in every name that SECRET can match.
SECRET_STEMS = ("passw", "passp", "passc", "pwd", "secret", "token", "credential", "key")
KEY_BLOCK = re.compile(r"-----BEGIN (?P<name>[A-Z ]{0,30}PRIVATE KEY)-----(?:[A-Za-z0-9+/=\s:,]|-(?!-))*+-----END (?P=name)-----")

_DIGIT = "|".join(DIGITS)
_AT = r"(?:\s*[\[({<]\s*at\s*[\])}>]\s*|&(?:#0*64|#x0*40|commat);)"
_DOT = r"(?:\s*[\[({<]\s*dot\s*[\])}>]\s*|&(?:#0*46|#x0*2e|period);)"
_HOST = r"[A-Za-z0-9-]+"
# A bare "at" is a common word: it counts only before a host whose dots are spelled too.
DISGUISE = re.compile(
    rf"(?P<at>(?<=[A-Za-z0-9])(?:{_AT}|\s+at\s+(?={_HOST}(?:\s+dot\s+|{_DOT}){_HOST})))(?=[A-Za-z0-9])"
    rf"|(?P<dot>(?<=[A-Za-z0-9])(?:{_DOT}|\s+dot\s+)(?=[A-Za-z0-9]))"
    rf"|(?P<digits>\b(?:plus[\s,-]+)?(?:{_DIGIT})(?:[\s,-]+(?:{_DIGIT}))*+\b)",
    re.IGNORECASE,
)
# One of these stands in every text that DISGUISE can match.
TRIGGER = re.compile(
    rf"&(?:#|commat|period)|[\[({{<]\s*at\b|\bdot\b|\b(?:{_DIGIT})[\s,().-]++(?:[0-9]|(?:{_DIGIT})\b)|[0-9+][\s,().-]*+(?:{_DIGIT})\b", re.IGNORECASE
)
_BETWEEN = re.compile(r"[\s,().-]*+")
_NUMBER = re.compile(rf"[0-9]|(?:{_DIGIT})\b", re.IGNORECASE)
_WORD = re.compile(rf"plus|{_DIGIT}", re.IGNORECASE)

SPAN = StructType(
    [
        StructField("kind", StringType()),
        StructField("start", LongType()),
        StructField("end", LongType()),
        StructField("disguised", BooleanType()),
    ]
)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses found from their @ sign, so long words without one cost nothing."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (host := DOMAIN.match(text, at + 1)):
            spans.append((start, free := host.end()))
        else:
            free = at + 1
        at = text.find("@", free)
    return spans


def secrets(text: str) -> list[tuple[int, int]]:
    """Secret values without their names and quotes, and whole private key blocks."""
    low = text.lower()
    if not any(stem in low for stem in SECRET_STEMS):
        return []
    spans = []
    for m in SECRET.finditer(text):
        if m["quoted"]:
            spans.append(m.span("quoted"))
        elif not m["call"] and re.search("[0-9]", m["bare"]) and re.search("[A-Za-z]", m["bare"]):
            spans.append(m.span("bare"))
    return sorted(spans + [m.span() for m in KEY_BLOCK.finditer(text)]) if "PRIVATE KEY" in text else spans


def detect(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind as listed in ``KINDS``, then start."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    ips = [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    cards = [m.span() for m in CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(d := digits(m)) <= 19 and luhn(d)]
    phones = [m.span() for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15] if "+" in text else []
    return [(k, *s) for k, spans in zip(KINDS, (emails(text), ips, cards, phones, secrets(text)), strict=True) for s in spans]


def latin(char: str) -> str:
    """One ASCII character that ``char`` looks like, or ``char`` itself."""
    if (digit := unicodedata.decimal(char, None)) is not None:
        return str(digit)
    wide = unicodedata.normalize("NFKC", char) if char >= "！" else char
    return LOOKALIKES.get(wide, wide)


def disguises(text: str) -> Iterator[re.Match]:
    """The disguises of a text, without short runs of spelled digits that stand alone."""
    reached = 0  # where the phone punctuation after the last run of spelled digits ends
    for m in DISGUISE.finditer(text):
        if m["digits"]:
            before = m.start()
            while before > reached and (text[before - 1] in ",().-" or text[before - 1].isspace()):
                before -= 1
            follows = before == reached > 0 or before > 0 and text[before - 1] in "+0123456789"
            reached = _BETWEEN.match(text, m.end()).end()
            if not follows and not _NUMBER.match(text, reached) and len(_WORD.findall(m[0])) < MIN_SPELLED:
                continue
        yield m


def rewrite(text: str) -> tuple[str, np.ndarray, np.ndarray, np.ndarray] | None:
    """The text without disguises; per character its source start, end, and if it was rewritten.

    None if there is nothing to rewrite.
    """
    plain, source = text, np.arange(len(text))
    if not text.isascii():
        if hidden := [m.span() for m in INVISIBLE.finditer(text)]:
            source = np.delete(source, np.concatenate([np.arange(*span) for span in hidden]))
            plain = INVISIBLE.sub("", text)
        plain = FOREIGN.sub(lambda m: latin(m[0]), plain)
    out, starts, ends, last = [], [], [], 0

    def keep(a: int, b: int) -> None:
        out.append(plain[a:b])
        starts.append(source[a:b])
        ends.append(source[a:b] + 1)

    if TRIGGER.search(plain):
        for m in disguises(plain):
            keep(last, m.start())
            if m["digits"]:
                pieces = [(DIGITS.get(d[0].lower(), "+"), m.start() + d.start(), m.start() + d.end()) for d in _WORD.finditer(m[0])]
            else:
                pieces = [("@" if m["at"] else ".", m.start(), m.end())]
            out.append("".join(p[0] for p in pieces))
            starts.append(source[[p[1] for p in pieces]])
            ends.append(source[[p[2] - 1 for p in pieces]] + 1)
            last = m.end()
    if not last and plain == text:
        return None
    keep(last, len(plain))
    start, end, written = np.concatenate(starts), np.concatenate(ends), "".join(out)
    changed = np.fromiter((text[a:b] != c for a, b, c in zip(start.tolist(), end.tolist(), written, strict=True)), bool, len(written))
    if len(source) < len(text):  # what follows a vanished character counts as rewritten
        changed[1:] |= np.isin(start[1:] - 1, np.setdiff1d(np.arange(len(text)), source))
    return written, start, end, changed


def find(text: str | None) -> list[dict]:
    text = text or ""
    spans = [(*s, False) for s in detect(text)]
    if written := rewrite(text):
        clear, starts, ends, changed = written
        before = np.concatenate(([0], np.cumsum(changed)))
        for kind, a, b in detect(clear):
            start, end = int(starts[a]), int(ends[b - 1])
            taken = any(k == kind and s <= start and end <= e for k, s, e, hidden in spans if not hidden)
            if before[b] > before[a] and not taken:
                spans.append((kind, start, end, True))
    spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return [dict(zip(("kind", "start", "end", "disguised"), s, strict=True)) for s in spans]


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``found``, its spans of personal data in characters, ends exclusive.

    Spans are ordered by kind (email, ip, card, phone, secret), then start; ``disguised`` marks
    those only found after rewriting.  Null and empty texts have none.
    """
    return per_text(
        docs, [StructField("found", ArrayType(SPAN))], lambda: lambda texts: [(find(t),) for t in texts], id_col, text_col
    )
