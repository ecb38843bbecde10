"""Format conversations as training text with a loss mask, and validate their role order.

Validation uses a state machine whose state is the previous turn's role. A long conversation can
therefore be formatted in separate parts, each needing only the last role of the previous part.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import slice_text_batches
from ledgerloom.llm.chat_template import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    RoleSpec,
    unescape,
)
from ledgerloom.llm.columns import exclusive_scan, text_or_empty
from ledgerloom.operators.frames import broadcast_if_small, summarise
from ledgerloom.operators.ordering import RunningTotal, with_running_totals
from ledgerloom.sources.scratch import Staged

_TURN_ORDER = ("is_unnumbered", "turn", "role", "text_hash")
_ROWS_PER_BATCH = 10_000


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = 256,
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows into one row per `conv_id` and `part`.

    A part holds at most `turns_per_part` turns, so most conversations have only part 0. Columns:

    - `segments`: the `text` of each marker and each escaped turn, with its `loss` flag;
    - `violations`: the `turn`, `role` and previous role (`after`) of each invalid transition;
    - `is_complete`: whether the conversation ends on a valid role; null except in the last part.

    Turns that violate the role order are kept. Turns are sorted by number, nulls last, with ties
    broken by role and text hash. Duplicate rows count as separate turns. Null roles and texts
    become empty strings, and a null `conv_id` forms its own conversation. Other columns are
    ignored. Empty input returns no rows.
    """
    normalized_df = turns_df.select(
        F.struct("conv_id").alias("chat"),
        F.isnull("turn").alias("is_unnumbered"),
        F.col("turn").cast("bigint"),
        text_or_empty("role").alias("role"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )
    parts_df = summarise(
        _split_into_parts(normalized_df, turns_per_part),
        ["chat", "part"],
        "sort_array(collect_list(said)) AS turns",
        "max(entry_state) AS entry_state",
        "count(goes_on) = 0 AS is_last",
    ).filter("size(turns) > 0")
    begin = F.array(F.when(F.col("part") == 0, _build_segment(F.lit(template.begin))))
    body = F.flatten(
        F.transform("turns", lambda turn: _build_turn_segments(turn, template))
    )
    final_state = F.element_at("turns", -1)["role"]
    may_end = _match_role(final_state, template, lambda role: role.may_end, False)
    return parts_df.select(
        "chat.conv_id",
        "part",
        F.concat(F.array_compact(begin), body).alias("segments"),
        _find_role_violations(F.col("turns"), F.col("entry_state"), template).alias(
            "violations"
        ),
        F.when(F.col("is_last"), may_end).alias("is_complete"),
    )


def render(parts_df: DataFrame) -> DataFrame:
    """Replace `segments` with the concatenated `text` and its `loss_spans` (code point offsets)."""
    lengths = F.transform("segments", lambda segment: F.length(segment["text"]))

    def build_loss_span(segment: Column, start: Column) -> Column:
        end = start + F.length(segment["text"])
        return F.when(segment["loss"], F.struct(start.alias("start"), end.alias("end")))

    spans = F.zip_with(
        "segments", exclusive_scan(lengths, lambda acc, x: acc + x), build_loss_span
    )
    output_columns = {
        "text": F.concat_ws("", "segments.text"),
        "loss_spans": F.array_compact(spans),
    }
    return parts_df.withColumns(output_columns).drop("segments")


def summarize_rendered_chats(
    rendered_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute counts and SHA-256 digests per `conv_id` from the rendered text and loss mask.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans. Hashing is sequential, so a
    conversation's parts stream through a single task, which holds only a few in memory at a time.
    """

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part for batch in slice_text_batches(batches) for part in batch.to_pylist()
        )
        digests = (
            (conv_id, _compute_chat_digest(chat_parts, template))
            for conv_id, chat_parts in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(digests, _ROWS_PER_BATCH):
            conv_ids, summaries = zip(*rows, strict=True)
            batch = pa.RecordBatch.from_pylist(list(summaries))
            yield batch.add_column(0, "conv_id", pa.array(conv_ids, pa.int64()))

    return (
        rendered_df.select(
            F.col("conv_id").cast("bigint"), "part", "text", "loss_spans"
        )
        .withColumn("text", F.make_valid_utf8("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(
            compute_digests,
            "conv_id bigint, n_turns bigint, turns_sha256 string,"
            " loss_chars bigint, loss_sha256 string, formatted_chars bigint",
        )
    )


def _split_into_parts(turns_df: DataFrame, part_size: int) -> DataFrame:
    """Assign each turn (`said`) to a `part` of its `chat`. Only long chats need row numbers.

    A part's last turn also emits the `entry_state` of the next part, and its first turn emits a
    `goes_on` flag marking the previous part as not the last.
    """
    turn_struct = f"struct({', '.join(_TURN_ORDER)}, text)"
    single_part_exprs = (
        "chat",
        "0L part",
        f"{turn_struct} said",
        "string(NULL) entry_state",
        "boolean(NULL) goes_on",
    )
    turn_counts_df = summarise(turns_df, ["chat"], "count(*) AS turns")
    long_chats = Staged(turn_counts_df.filter(f"turns > {part_size}"), chats="count(*)")
    if not long_chats.figures["chats"]:
        long_chats.discard()
        return turns_df.selectExpr(*single_part_exprs)

    long_chats_df = broadcast_if_small(long_chats.rows, long_chats.figures["chats"])
    numbered_df = with_running_totals(
        turns_df.join(long_chats_df, "chat", "left_semi"),
        ["chat", *_TURN_ORDER],
        RunningTotal("place", "1", per=["chat"]),
    )
    multi_part_df = numbered_df.selectExpr(
        "*", f"(place - 1) DIV {part_size} AS own"
    ).selectExpr(
        "chat",
        f"""stack(3,
            own, {turn_struct}, NULL, NULL,
            IF(place % {part_size} = 0, own + 1, NULL), NULL, role, NULL,
            IF((place - 1) % {part_size} = 0, own - 1, NULL), NULL, NULL, true
        ) AS (part, said, entry_state, goes_on)""",
    )
    single_part_df = turns_df.join(long_chats_df, "chat", "left_anti").selectExpr(
        *single_part_exprs
    )
    return single_part_df.unionByName(multi_part_df.filter("part >= 0"))


def _compute_chat_digest(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _match_role(
    role_name: Column, template: ChatTemplate, value_fn: Callable, default
) -> Column:
    """Return `value_fn(role)` for the template role named `role_name`, or `default` if unknown."""
    cases = (
        F.when(role_name == name, value_fn(role))
        for name, role in template.roles.items()
    )
    return F.coalesce(*cases, F.lit(default))


def _find_role_violations(
    turns: Column, entry_state: Column, template: ChatTemplate
) -> Column:
    """Return the invalid role transitions. `entry_state` is null at the start of a conversation."""

    def check_transition(turn: Column, previous_role: Column) -> Column:
        role_name = turn["role"]
        is_allowed = F.when(
            previous_role.isNull(), role_name.isin(*template.first_roles)
        ).otherwise(
            _match_role(
                previous_role,
                template,
                lambda role: role_name.isin(*role.followed_by),
                False,
            )
        )
        return F.when(~is_allowed, F.struct(turn["turn"], role_name, previous_role))

    previous_roles = F.slice(
        F.concat(F.array(entry_state), turns["role"]), 1, F.size(turns)
    )
    violations = F.array_compact(F.zip_with(turns, previous_roles, check_transition))
    return violations.cast("array<struct<turn: bigint, role: string, after: string>>")


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    text = _escape(turn["text"], template)

    def wrap_in_markers(role: RoleSpec) -> Column:
        return F.array(
            _build_segment(F.lit(role.opening)),
            _build_segment(text, role.is_trained),
            _build_segment(
                F.lit(role.closing), role.is_trained and template.train_on_closing
            ),
        )

    opening, separator, closing = map(F.lit, template.other_role)
    fallback = (opening, _escape(turn["role"], template), separator, text, closing)
    return _match_role(
        turn["role"], template, wrap_in_markers, F.array(*map(_build_segment, fallback))
    )


def _build_segment(text: Column, loss: bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _escape(text: Column, template: ChatTemplate) -> Column:
    """Double each backslash and insert a backslash after the first character of each marker."""
    return F.regexp_replace(text, rf"(?s)(?=\\|{template.marker_pattern}).", r"$0\\")
