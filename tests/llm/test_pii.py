"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import random
import re

from ledgerloom.llm.pii import BASE_RECOGNIZERS, detect_pii, redact
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import to_multiset

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character in "0123456789"]


def is_card(match: str) -> bool:
    reversed_digits = extract_digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts, **options) -> list[list]:
    rows = detect_pii(documents(spark, texts), **options).orderBy("doc_id").collect()
    return [row.spans for row in rows]


def test_base_recognizers_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"0123456789" * 2,
        *"... --@+()_a🙂é\n",
        "b@c.d",
        "1.2.3.4",
        ".255",
        ".0256",
        CARD,
    ]
    fragments += ["+1 (555) 010-9999", " order ", " version ", "0000000000000"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)
    ]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4@5.6.7.8",
        "999.1.1.1.1",
        "0" * 30 + "7.0.0.1",
        f"{CARD}@a.b",
    ]
    actual = collect_spans(spark, texts, recognizers=BASE_RECOGNIZERS)
    for text, spans in zip(texts, actual, strict=True):
        assert [(span.kind, span.start, span.end) for span in spans] == reference_spans(
            text
        )


def test_checksums_and_context_words_determine_matches_and_scores(spark):
    expected = {
        f"pay to {IBAN}.": [("iban", 0.8)],
        f"IBAN: {IBAN.replace(' ', '')}": [("iban", 1.0)],
        IBAN.replace("82", "83"): [],
        CARD: [("card", 0.8)],
        f"order {CARD}": [("card", 0.6)],
        f"card {CARD[:-1]}2": [],
        "2031 4111111111111111": [("adjoining_card", 0.6)],
        "123-45-6789": [],
        "Her SSN is 123-45-6789": [("ssn", 0.75)],
        "SSN" + " far" * 20 + " 123-45-6789": [],
        "555-010-9999 (mobile)": [("national_phone", 0.75)],
        "(555) 010-9999": [("national_phone", 0.6)],
        "invoice (555) 010-9999": [],
    }
    actual = collect_spans(spark, list(expected))
    assert [[(span.kind, span.score) for span in spans] for spans in actual] == list(
        expected.values()
    )


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "a" * 10**6 + " x@y.z",
        "7" * 10**6,
        "1 " * 300_000,
        "x@" + "y." * 200_000 + "z",
    ]
    texts.append("é 10.0.0.1," * 30_000)
    assert [
        (len(spans), spans and spans[-1].end) for spans in collect_spans(spark, texts)
    ] == [
        (1, 10**6 + 6),
        (0, []),
        (0, []),
        (1, 400_003),
        (30_000, 329_999),
    ]
    assert redact(documents(spark, texts[-1:])).first().text == "é <IP>," * 30_000


def test_redacts_overlapping_spans_and_preserves_other_data(spark):
    redactions = {
        "🙂 a@b.cc,\ufeff 10.0.0.1\ufeff!": "🙂 <EMAIL>,\ufeff <IP>\ufeff!",
        "+1 (555) 010-9999 or u@1.2.3.4": "<PHONE> or <EMAIL>",
    }
    texts = [*redactions, *EDGE_CASE_TEXTS] * 2
    docs = with_clashing_columns(
        documents(spark, texts, [None] * len(texts)), "spans", "span"
    )
    redacted_df = redact(docs)
    assert redacted_df.columns == docs.columns
    assert to_multiset(redacted_df.select("text", "spans")) == to_multiset(
        (redactions.get(t, t), "extra") for t in texts
    )
    assert detect_pii(docs).columns == docs.columns


def test_empty_input_returns_no_rows(spark):
    assert collect_spans(spark, []) == redact(documents(spark, [])).collect() == []
