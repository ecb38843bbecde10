"""Finding and redacting personal data, with SQL functions alone and without a shuffle.

A regular expression proposes a span, a validator such as a checksum confirms it, and the words
around it raise or lower its score. Offsets count code points from 0, and ends are exclusive.
"""

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import let, exclusive_scan, text_or_empty

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.35, 0.2

_CARD_CONTEXT_PATTERN = "card|visa|mastercard|amex|credit|debit"
_PHONE_CONTEXT_PATTERN = "phone|tel|call|mobile|fax"
_SPANS_SCHEMA = (
    "array<struct<start: int, priority: int, end: int, kind: string, score: double>>"
)
# Decoding drops one leading byte-order mark, which must not be a character of the text.
_UTF32_BOM = codecs.BOM_UTF32_BE


def passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.ascii(F.substr(digits, -place, F.lit(1))) - ord("0")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """ISO 7064: with its first four characters put last and letters as 10 to 35, it leaves 1."""

    def append(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), append) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: (F.length(digits) <= 19) & passes_luhn(digits),
    )


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    The leftmost, non-overlapping matches of `pattern` that pass `confirm` start at `score`.
    Every match contains `cue`, a cheaper pattern that spares most texts the search. `supporting`
    and `opposing` are context words, separated by `|`.
    """

    kind: str
    pattern: str
    score: float
    supporting: str
    opposing: str = "order|invoice|serial|tracking|isbn"
    confirm: Callable[[Column], Column] = F.isnotnull
    cue: str = "[0-9]"


# Possessive quantifiers and look-behinds keep each search linear and free of recursion, even on
# megabytes of letters or digits. These four start so high that no context word dismisses them.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        supporting="email|mail|contact|write",
        cue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.75,
        supporting="ip|address|host|client|server",
        opposing="version|release|section",
        confirm=_is_ipv4_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        score=0.8,
        supporting=_CARD_CONTEXT_PATTERN,
        confirm=_is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.75,
        supporting=_PHONE_CONTEXT_PATTERN,
        confirm=_is_phone_number,
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    # Next to another number, a card is only part of the run of digits that "card" checks.
    Recognizer(
        "adjoining_card",
        r"(?<=[0-9][ -])[0-9]{13,19}+(?![0-9])|(?<![0-9])[0-9]{13,19}+(?=[ -][0-9])",
        score=0.6,
        supporting=_CARD_CONTEXT_PATTERN,
        confirm=passes_luhn,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        score=0.8,
        supporting="iban|account|bank|transfer",
        confirm=passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        score=0.4,
        supporting="ssn|social security|taxpayer",
    ),
    Recognizer(
        "national_phone",
        r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        score=0.6,
        supporting=_PHONE_CONTEXT_PATTERN,
    ),
    Recognizer(
        "national_phone",
        r"(?<![0-9])[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        score=0.4,
        supporting=_PHONE_CONTEXT_PATTERN,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `spans`: the `kind`, `start`, `end` and `score` of each find in the whole text.

    They are ordered by start, then as the recognizers are. Spans of different recognizers may
    overlap. A null or empty text has none. Every row stays, repeated or not.
    """
    return docs.withColumn(
        "spans", _detect_spans(text_or_empty(), recognizers, min_score)
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each find in `text` by its kind, as in `<EMAIL>`. All else stays, null texts too.

    Overlapping spans are covered by one placeholder, that of the first.
    """
    text = F.col("text")
    redacted = let(
        _detect_spans(text_or_empty(), recognizers, min_score),
        lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans)).otherwise(
            text
        ),
    )
    return docs.withColumn("text", redacted)


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    by_cue: dict[str, list[Column]] = {}
    for priority, recognizer in enumerate(recognizers):
        by_cue.setdefault(recognizer.cue, []).append(
            _find_candidate_spans(text, recognizer, priority)
        )
    searches = (
        F.when(text.rlike(cue), F.concat(*proposed)).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )
        for cue, proposed in by_cue.items()
    )
    accepted = F.filter(F.concat(*searches), lambda span: span["score"] >= min_score)
    return F.transform(F.sort_array(accepted), lambda span: span.dropFields("priority"))


def _find_candidate_spans(
    text: Column, recognizer: Recognizer, priority: int
) -> Column:
    """Each match as a span, whose score is null unless it is confirmed.

    The text is gaps and matches in turn, so a match's place is the sum of the lengths before it.
    """

    def placed(matches: Column, gaps: Column) -> Column:
        def span(gap_start: Column, n: Column) -> Column:
            start = gap_start + F.length(gaps[n])
            score = F.when(
                recognizer.confirm(matches[n]),
                _score_with_context(recognizer, gaps[n], gaps[n + 1]),
            )
            end = start + F.length(matches[n])
            return F.struct(start, F.lit(priority), end, F.lit(recognizer.kind), score)

        strides = F.transform(
            matches, lambda match, n: F.length(gaps[n]) + F.length(match)
        )
        return F.transform(exclusive_scan(strides, lambda a, b: a + b), span).cast(
            _SPANS_SCHEMA
        )

    def if_any(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: placed(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), if_any)


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    """The context reaches no further than the recognizer's neighbouring matches."""
    context = F.concat_ws(
        " ", F.right(before, F.lit(CONTEXT_BEFORE)), F.left(after, F.lit(CONTEXT_AFTER))
    )
    raised = F.when(
        context.rlike(rf"(?i)\b(?:{recognizer.supporting})\b"), SUPPORT
    ).otherwise(0)
    lowered = F.when(
        context.rlike(rf"(?i)\b(?:{recognizer.opposing})\b"), DOUBT
    ).otherwise(0)
    return F.least(F.round(recognizer.score + raised - lowered, 6), F.lit(1.0))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Pieces are cut from UTF-32, where an offset is found without reading the text up to it."""

    def rebuilt(wide: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            cut = F.substr(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), cut), "UTF-32")

        def through(span: Column, covered: Column) -> Column:
            placeholder = F.format_string("<%s>", F.upper(span["kind"]))
            start = span["start"]
            return F.when(
                start >= covered, F.concat(piece(covered, start), placeholder)
            )

        covered = exclusive_scan(spans["end"], lambda a, b: F.greatest(a, b))
        tail = piece(F.array_max(spans["end"]), F.length(text))
        return F.concat_ws("", F.zip_with(spans, covered, through), tail)

    return let(F.encode(text, "UTF-32"), rebuilt)
