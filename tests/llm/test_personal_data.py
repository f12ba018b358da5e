"""Plain matches against the defining patterns, disguised ones against their source text.

All names, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import pytest

from cohortlens.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(kind: str, text: str):
    for found in re.finditer(PATTERNS[kind], text):
        digits = re.sub("[^0-9]", "", found.group())
        if (
            kind == "email"
            or (kind == "ip" and all(int(x) <= 255 for x in found.group().split(".")))
            or (kind == "card" and 16 <= len(digits) <= 19 and pd.passes_luhn(digits))
            or (kind == "phone" and 8 <= len(digits) <= 15)
        ):
            yield found.span()


def test_plain_matches_follow_the_patterns():
    rng = random.Random(2)
    parts = ["a", "b.", "@", "-", ".", "1", "25", "300", " ", "+", "(", ")", "é", "\n", "4111 1111 1111 1111", "x@y.z", "1.2.3.4"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 25)))
        for kind, find in pd.FINDERS.items():
            assert list(find(text)) == list(by_pattern(kind, text)), (kind, text)


@pytest.mark.parametrize(
    ("text", "kind", "source"),
    [
        ("Write to ann (at) mail [dot] example [dot] com now", "email", "ann (at) mail [dot] example [dot] com"),
        ("or ann at example dot com, please", "email", "ann at example dot com"),
        ("or аnn@example.com too", "email", None),
        ("host 10 dot 20 dot 30 dot 40 is up", "ip", "10 dot 20 dot 30 dot 40"),
        ("call +one five five five zero one two three four!", "phone", "+one five five five zero one two three four"),
        ("call +1 202 555 four 123 today", "phone", "+1 202 555 four 123"),
        ("card ４１１１ １１１１ １１１１ １１１１ ends", "card", "４１１１ １１１１ １１１１ １１１１"),
    ],
)
def test_disguised(text, kind, source):
    plain, disguised = pd.find_personal_data(text)
    if source is None:
        assert plain[kind] and not disguised[kind]
    else:
        assert [text[a:b] for a, b in disguised[kind]] == [source]


def test_the_hint_passes_every_text_that_changes(monkeypatch):
    rng = random.Random(4)
    parts = ["one", "Four", "5", "+1 202 555", " ", " ", "-", "dot", ".", "at", "@", "(", ")", "[", "]", "<", "}", "ann", "com", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(50_000)]
    found = [pd.find_personal_data(text) for text in texts]
    monkeypatch.setattr(pd, "_HINT", re.compile(""))
    for text, before in zip(texts, found):
        assert pd.find_personal_data(text) == before, text


def test_clean_text_and_long_runs():
    assert pd.find_personal_data("Meet me at noon. One dot is enough; look at example pages.")[1] == {k: [] for k in pd.KINDS}
    began = time.time()
    for run in ("a" * 200_000, "1" * 200_000, "1." * 100_000, "+1" + " " * 200_000, "@" * 200_000, " " * 200_000, "one " * 50_000):
        pd.find_personal_data(run)
    assert time.time() - began < 20


def test_documents(make_docs):
    docs = make_docs([(1, None), (2, ""), (3, "a@b.c"), (3, "a@b.c")]).selectExpr("*", "'x' AS spans")
    got = sorted((r.doc_id, r.n_email, r.spans) for r in pd.find_in_documents(docs).collect())
    assert got == [(1, 0, ""), (2, 0, ""), (3, 1, "email:0:5"), (3, 1, "email:0:5")]


def test_time_grows_with_the_text_only():
    """Made-up text of a million blanks, and of very many addresses, each with one disguised address."""
    disguise = "ann (at) host dot com"
    start = time.perf_counter()
    for text in (" " * 1_000_000 + disguise, " " * 1_000_000 + "x dot y", "a@b.com " * 100_000 + disguise):
        plain, disguised = pd.find_personal_data(text)
        assert len(disguised["email"]) == ("(at)" in text) and len(plain["email"]) == text.count("@b")
    assert time.perf_counter() - start < 60


def test_disguises_after_blanks_and_each_other():
    cases = {"a  (at)  b   [dot] [dot] c": "a@b..c", "x   dot   dot y": "x.dot y", "one\n dot\t two": "one.two", "a ( at ) b": "a@b"}
    for text, expected in cases.items():
        assert pd.undisguised(text)[0] == expected
