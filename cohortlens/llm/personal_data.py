"""Personal data in whole texts, plain or disguised, with exact character positions.

Plain e-mail addresses, IP addresses, card and phone numbers are found in the
text as it stands.  For disguised ones small transducers rewrite the text:
look-alike letters and digits of other scripts become ASCII, spelled-out digits
become digits, and "(at)", "[dot]" or "name at host dot com" become signs.  Each
rewritten piece remembers where it came from, so what is found in the rewritten
text is mapped back to the characters of the source.

Positions count code points and ends are exclusive.  Matches of one kind never
overlap, and a disguised match never overlaps a plain one.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.text_blocks import map_texts

KINDS = ("email", "ip", "card", "phone")
RESULT = (
    "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string, n_disguised bigint"
)

Span = tuple[int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Letters of other scripts that look like these ASCII letters.
LOOK_ALIKES = {
    "а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "ӏ": "l", "о": "o", "р": "p",
    "ѕ": "s", "х": "x", "у": "y", "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "К": "K",
    "М": "M", "О": "O", "Р": "P", "Т": "T", "Х": "X", "α": "a", "ο": "o", "ρ": "p", "ν": "v", "ι": "i",
}
SPELLED_DIGITS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")

_DIGIT_WORD = "|".join(SPELLED_DIGITS)
# Blanks are read from the first of a run only, so a long run is read once.
_BLANKS = r"(?<!\s)\s++"
_DOT = rf"(?:{_BLANKS})?[\[({{<]\s*(?:dot|\.)\s*[\])}}>]\s*|{_BLANKS}dot\s+"
_AT = rf"(?:{_BLANKS})?[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*"
_DISGUISE = re.compile(
    rf"(?P<digits>\b(?:{_DIGIT_WORD})(?:[\s-]*(?:\b(?:{_DIGIT_WORD})\b|[0-9]))+)"
    rf"|(?P<at>{_AT}|{_BLANKS}at\s+(?=[A-Za-z0-9-]+(?:(?:{_DOT}|\.)[A-Za-z0-9-]+)*(?:{_DOT})[A-Za-z0-9-]))"
    rf"|(?P<dot>{_DOT})",
    re.IGNORECASE,
)
_ONE_DIGIT = re.compile(rf"{_DIGIT_WORD}|[0-9]", re.IGNORECASE)
#: Found in every text that _DISGUISE can change, and cheaper to look for.
_HINT = re.compile(
    rf"\bdot\b|\b(?:{_DIGIT_WORD})[\s-]*(?:\b(?:{_DIGIT_WORD})\b|[0-9])|[\[({{<]\s*(?:at|@|\.)\s*[\])}}>]",
    re.IGNORECASE,
)


def find_emails(text: str) -> Iterator[Span]:
    """Addresses, found from each @ outwards so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def find_ips(text: str) -> Iterator[Span]:
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.groups()):
            yield found.span()


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_cards(text: str) -> Iterator[Span]:
    for found in _CARD.finditer(text):
        if found.end() - found.start() <= 37:
            digits = _NOT_DIGIT.sub("", found.group())
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                yield found.span()


def find_phones(text: str) -> Iterator[Span]:
    for found in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", found.group())) <= 15:
            yield found.span()


FINDERS = {"email": find_emails, "ip": find_ips, "card": find_cards, "phone": find_phones}


class _Folded(dict):
    """One ASCII character for each look-alike, wide character or foreign digit."""

    def __missing__(self, point: int) -> int:
        char = chr(point)
        plain = LOOK_ALIKES.get(char, char)
        if point > 127 and plain == char:
            number = unicodedata.decimal(char, None)
            other = str(number) if number is not None else unicodedata.normalize("NFKC", char)
            plain = other if len(other) == 1 and other.isascii() and not other.isspace() else char
        self[point] = ord(plain)
        return self[point]


_FOLDED = _Folded()


def undisguised(text: str) -> tuple[str, list[int], list[int]] | None:
    """The rewritten text and where its pieces start, in it and in the source; None if nothing changes."""
    folded = text if text.isascii() else text.translate(_FOLDED)
    if not _HINT.search(folded):
        return None if folded == text else (folded, [0], [0])
    out, new_starts, old_starts, length, done = [], [0], [0], 0, 0

    def add(piece: str, source: int) -> None:
        nonlocal length
        if piece:
            out.append(piece)
            new_starts.append(length)
            old_starts.append(source)
            length += len(piece)

    for found in _DISGUISE.finditer(folded):
        add(folded[done : found.start()], done)
        if found["digits"]:
            for digit in _ONE_DIGIT.finditer(folded, *found.span()):
                word = digit.group().lower()
                add(str(SPELLED_DIGITS.index(word)) if len(word) > 1 else word, digit.start())
        else:
            add("@" if found["at"] else ".", found.start())
        done = found.end()
    add(folded[done:], done)
    return "".join(out), new_starts, old_starts


def source_span(span: Span, text_length: int, new_starts: list[int], old_starts: list[int], folded: str) -> Span:
    """Map a span of the rewritten text to the source characters it came from."""
    first = bisect_right(new_starts, span[0]) - 1
    last = bisect_right(new_starts, span[1] - 1) - 1
    start = old_starts[first] + span[0] - new_starts[first]
    end = old_starts[last] + span[1] - new_starts[last]
    word = _ONE_DIGIT.match(folded, old_starts[last])
    if word and len(word.group()) > 1 and span[1] - new_starts[last] == 1:
        nxt = new_starts[last + 1] if last + 1 < len(new_starts) else None
        if nxt is None or nxt == span[1]:
            end = max(end, word.end())
    return start, min(end, text_length)


def find_personal_data(text: str) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Plain and disguised matches by kind, each in order."""
    plain = {kind: list(find(text)) for kind, find in FINDERS.items()}
    disguised: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if rewritten := undisguised(text):
        new_text, new_starts, old_starts = rewritten
        folded = text if text.isascii() else text.translate(_FOLDED)
        taken = sorted(span for spans in plain.values() for span in spans)
        starts, ends = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
        for kind, find in FINDERS.items():
            for span in find(new_text):
                start, end = source_span(span, len(text), new_starts, old_starts, folded)
                before = bisect_left(starts, end)
                if not before or ends[before - 1] <= start:
                    disguised[kind].append((start, end))
    return plain, disguised


def listed(spans: dict[str, list[Span]]) -> str:
    """``kind:start:end`` of all spans, by kind and then by start, joined by commas."""
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(spans[kind]))


def find_in_documents(docs: DataFrame) -> DataFrame:
    """One row per document: plain matches by kind, their digest, all spans, and how many are disguised.

    A null text counts as empty.  Repeated rows are read each, and columns
    other than doc_id and text are ignored.
    """

    def run(block: pa.RecordBatch) -> dict:
        found = [find_personal_data(text or "") for text in block.column(1).to_pylist()]
        out = {f"n_{kind}": pa.array([len(plain[kind]) for plain, _ in found], pa.int64()) for kind in KINDS}
        out["base_sha256"] = [hashlib.sha256(listed(plain).encode()).hexdigest() for plain, _ in found]
        out["spans"] = [listed({kind: plain[kind] + more[kind] for kind in KINDS}) for plain, more in found]
        out["n_disguised"] = pa.array([sum(map(len, more.values())) for _, more in found], pa.int64())
        return out

    return map_texts(docs, run, RESULT)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every row of ``documents``."""
    return find_in_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
