"""Formatting of conversations into training windows that fit a token budget.

Windows are spans of whole turns, selected using prefix sums of token counts. Every window starts with the
conversation's leading system turn, if it has one, and repeats a few turns of history. Repeated turns are context only:
each assistant message contributes to the loss in exactly one window.

Turns are formatted in *sections* of bounded length, each carrying the context it needs from earlier sections, so a
long conversation can be spread over as many tasks as it has sections. Section boundaries align with window boundaries
computed from the token counts of the whole conversation, so the section size never affects the windows. Most
conversations fit in one section, and their text is shuffled only once, even when audited.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    inline,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txlake.functions.common import named
from txlake.llm.batches import sanitize_text
from txlake.llm.chat_template import (
    BOS_TOKEN,
    CONTROL_STRINGS,
    ChatTemplate,
    parse_turns,
    unescape,
)
from txlake.llm.documents import repeat_rows
from txlake.llm.token_counts import ChunkedEncoder
from txlake.operators.scaling import (
    broadcast_if_small,
    number_rows,
    range_partition_and_sort,
)
from txlake.sources.scratch import materialize

WINDOW_TYPE = """struct<
    window_no: int, n_turns: int, n_repeated: int, n_tokens: int, over_budget: boolean, text: string,
    loss_spans: array<struct<start: int, end: int>>, input_ids: array<int>, loss_mask: array<boolean>>"""
SECTION_SCHEMA = f"conv_id bigint, section bigint, windows array<{WINDOW_TYPE}>"
AUDIT_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_windows bigint"""
_AUDIT_INPUT_COLUMNS = (
    "conv_id",
    "section",
    "window_no",
    "n_repeated",
    "text",
    "loss_spans",
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class WindowBudget:
    """Window limits: `max_tokens` overall, and up to `history_turns` repeated turns totalling up to `history_tokens`.

    If `learn_stop` is set, the loss mask also covers the closing marker of each assistant turn.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    section_turns: int = 1024
    learn_stop: bool = False

    def __post_init__(self):
        if not (
            0 <= self.history_turns < self.section_turns
            and self.history_tokens >= 0
            and self.max_tokens > 0
        ):
            raise ValueError(
                "The budget must be positive, and a section longer than the history."
            )


class _Turn(NamedTuple):
    text: str
    ids: list[int]
    # Character and token ranges that contribute to the loss, if any.
    target: tuple[range, range] | None


def choose_window_spans(
    token_counts: list[int], first_new: int, capacity: int, budget: WindowBudget
) -> Iterator[tuple[int, int, int]]:
    """Yield the turn indices of each window: first history turn, first new turn and exclusive end.

    History is trimmed to fit the first new turn. A turn with more than `capacity` tokens gets its own window.
    """
    prefix_sums = [0, *accumulate(token_counts)]
    start = first_new
    while start < len(token_counts):
        history_budget = max(
            min(budget.history_tokens, capacity - token_counts[start]), 0
        )
        history_start = max(
            bisect_left(prefix_sums, prefix_sums[start] - history_budget),
            start - budget.history_turns,
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
            start + 1,
        )
        yield history_start, start, end
        start = end


class _WindowFormatter:
    """Formats a section's rows into windows. Markers and text are tokenized separately, so token counts are additive."""

    def __init__(self, encoder: ChunkedEncoder, budget: WindowBudget):
        self._encoder, self._budget = encoder, budget
        self._template = ChatTemplate(encoder.encoder.special_strings)
        self._marks = {
            marker: encoder.ids(marker).tolist() for marker in CONTROL_STRINGS
        }
        self._begin = _Turn(BOS_TOKEN, self._marks[BOS_TOKEN], None)

    def _turn(self, row: dict) -> _Turn:
        parts = self._template.render(row["role"], row["text"])
        ids = [
            self._marks.get(part) or self._encoder.ids(part).tolist() for part in parts
        ]
        end_part = 3 if self._budget.learn_stop else 2
        target = tuple(
            range(len(segments[0]), sum(map(len, segments[:end_part])))
            for segments in (parts, ids)
        )
        return _Turn(
            "".join(parts),
            ids[0] + ids[1] + ids[2],
            target if row["role"] == "assistant" else None,
        )

    def _window(self, turns: list[_Turn], n_repeated: int) -> dict:
        text, ids, mask, spans = "", [], [], []
        for index, turn in enumerate([self._begin, *turns]):
            turn_mask = [False] * len(turn.ids)
            if turn.target and index > n_repeated:
                char_range, token_range = turn.target
                spans.append(
                    {
                        "start": len(text) + char_range.start,
                        "end": len(text) + char_range.stop,
                    }
                )
                turn_mask[token_range.start : token_range.stop] = [True] * len(
                    token_range
                )
            text += turn.text
            ids += turn.ids
            mask += turn_mask
        counts = {"n_turns": len(turns), "n_repeated": n_repeated, "n_tokens": len(ids)}
        content = {
            "text": text,
            "loss_spans": spans,
            "input_ids": ids,
            "loss_mask": mask,
        }
        return counts | content | {"over_budget": len(ids) > self._budget.max_tokens}

    def sizes(self, rows: Iterator[dict]) -> Iterator[dict]:
        """Add `n_tokens` and `is_system` to each turn's row."""
        return (
            row
            | {
                "n_tokens": len(self._turn(row).ids),
                "is_system": row["role"] == "system",
            }
            for row in rows
        )

    def sections(self, turn_sizes: Iterator[dict]) -> Iterator[tuple[int, bool]]:
        """Yield each turn's section and whether the next section reuses it as history, for one sorted conversation."""
        budget = self._budget
        first_turn = next(turn_sizes)
        capacity = (
            budget.max_tokens
            - len(self._begin.ids)
            - first_turn["n_tokens"] * first_turn["is_system"]
        )
        remaining_counts = map(
            itemgetter("n_tokens"),
            turn_sizes if first_turn["is_system"] else chain([first_turn], turn_sizes),
        )
        yield from [(0, False)] * first_turn["is_system"]
        section, token_counts, first_new = 0, [], 0
        while True:
            # A window never has more turns than tokens, so this lookahead covers the section's last window.
            token_counts += islice(
                remaining_counts,
                first_new
                + budget.section_turns
                + budget.max_tokens
                - len(token_counts),
            )
            starts = (
                start
                for _, start, _ in choose_window_spans(
                    token_counts, first_new, capacity, budget
                )
            )
            section_end = next(
                (
                    start
                    for start in starts
                    if start - first_new >= budget.section_turns
                ),
                len(token_counts),
            )
            is_last, history_start = (
                section_end == len(token_counts),
                section_end - budget.history_turns,
            )
            yield from (
                (section, turn >= history_start and not is_last)
                for turn in range(first_new, section_end)
            )
            if is_last:
                return
            section, token_counts, first_new = (
                section + 1,
                token_counts[history_start:],
                budget.history_turns,
            )

    def windows(self, rows: list[dict]) -> Iterator[dict]:
        is_first_section = rows[0]["section"] == 0
        has_system = (
            rows[0]["purpose"] == "system"
            or is_first_section
            and rows[0]["role"] == "system"
        )
        turns = [self._turn(row) for row in rows]
        system_turns, turns = turns[:has_system], turns[has_system:]
        capacity = self._budget.max_tokens - sum(
            len(turn.ids) for turn in [self._begin, *system_turns]
        )
        first_new = sum(row["purpose"] == "history" for row in rows)
        spans = list(
            choose_window_spans(
                [len(turn.ids) for turn in turns], first_new, capacity, self._budget
            )
        ) or [(0, 0, 0)]
        for window_no, (history_start, start, end) in enumerate(spans):
            n_repeated = (
                0
                if is_first_section and window_no == 0
                else len(system_turns) + start - history_start
            )
            yield self._window(system_turns + turns[history_start:end], n_repeated) | {
                "window_no": window_no
            }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _batch_rows(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Group rows into batches of bounded size. A section row is weighted by its number of windows."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row["windows"]) if "windows" in row else 1
        if size >= _ROWS_PER_BATCH:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _map_partition_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], ddl: str
) -> DataFrame:
    """Stream the rows of each partition, in order, through the `transform` generator."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_rows(transform(_rows(batches))):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(apply, schema)


def _turn_order() -> list:
    return [asc_nulls_last("turn"), "role", "text"]


def _assign_sections(numbered_df: DataFrame, formatter: _WindowFormatter) -> DataFrame:
    """Add `section` and `is_lent` (whether the next section reuses the turn as history).

    Tokens are counted in parallel; only the counts pass through a single task per conversation.
    """

    def assign_partition(turn_sizes: Iterator[dict]) -> Iterator[dict]:
        for conversation, group in groupby(turn_sizes, itemgetter("conversation")):
            for row_number, (section, is_history) in enumerate(
                formatter.sections(group), 1
            ):
                yield {
                    "conversation": conversation,
                    "number": row_number,
                    "section": section,
                    "is_lent": is_history,
                }

    join_keys = ["conversation", "number"]
    key_schema = "conversation struct<conv_id: bigint>, number bigint"
    sizes_df = _map_partition_rows(
        numbered_df,
        formatter.sizes,
        f"{key_schema}, n_tokens bigint, is_system boolean",
    )
    sorted_df = sizes_df.repartition("conversation").sortWithinPartitions(join_keys)
    assignments_df = _map_partition_rows(
        sorted_df, assign_partition, f"{key_schema}, section bigint, is_lent boolean"
    )
    return materialize(numbered_df.join(assignments_df, join_keys))


def _split_into_sections(
    turns_df: DataFrame, formatter: _WindowFormatter, section_turns: int
) -> dict[bool, DataFrame]:
    """Assign each turn a `section` and a `purpose`: `own` for originals, `system` or `history` for context copies.

    The result maps True to conversations of at most `section_turns` turns, which are not split, and False to the rest.
    """
    columns = ("conversation.conv_id", "turn", "role", "text", "section", "purpose")
    turns_df = turns_df.withColumn("purpose", lit("own"))
    long_convs_df = materialize(
        turns_df.groupBy("conversation")
        .agg(*named(n_turns="count(*)"))
        .where(f"n_turns > {section_turns}")
    )
    if long_convs_df.isEmpty():
        return {True: turns_df.selectExpr("*", "0L AS section").select(*columns)}
    long_convs_df = broadcast_if_small(long_convs_df)
    unsplit_df = turns_df.join(long_convs_df, "conversation", "left_anti").selectExpr(
        "*", "0L AS section"
    )
    sorted_df = materialize(
        range_partition_and_sort(
            turns_df.join(long_convs_df, "conversation"), "conversation", *_turn_order()
        )
    )
    sectioned_df = _assign_sections(
        number_rows(sorted_df, ["conversation"], "number"), formatter
    )
    history_df = sectioned_df.where("is_lent").withColumn("section", col("section") + 1)
    section_counts_df = sectioned_df.groupBy("conversation").agg(
        *named(n_sections="max(section) + 1")
    )
    system_turns_df = sectioned_df.where("number = 1 AND role = 'system'").join(
        section_counts_df, "conversation"
    )
    system_copies_df = (
        repeat_rows(system_turns_df, "n_sections", "section")
        .where("section > 0")
        .select(sectioned_df.columns)
    )
    context_df = history_df.withColumn("purpose", lit("history")).union(
        system_copies_df.withColumn("purpose", lit("system"))
    )
    return {
        True: unsplit_df.select(*columns),
        False: sectioned_df.union(context_df).select(*columns),
    }


def format_sections(
    conversations: DataFrame,
    encoder: ChunkedEncoder,
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Like `format_windows`, but return one row per section: `conv_id`, `section` and its ordered `windows`.

    `is_whole` marks a section that holds an entire conversation. Filtering on it also skips formatting the others.
    """
    formatter = _WindowFormatter(encoder, budget)
    section_turns = budget.section_turns
    purpose_order = array_position(lit(["system", "history", "own"]), col("purpose"))

    def format_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, section), turns in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            yield {
                "conv_id": conv_id,
                "section": section,
                "windows": list(formatter.windows(list(turns))),
            }

    def format_turns(is_whole: bool, df: DataFrame) -> DataFrame:
        partitioned_df = df.repartition("conv_id", "section")
        sorted_df = partitioned_df.sortWithinPartitions(
            "conv_id", "section", purpose_order, *_turn_order()
        )
        return _map_partition_rows(
            sorted_df.drop("turn"), format_partition, SECTION_SCHEMA
        ).withColumn("is_whole", lit(is_whole))

    conversation_key = struct(col("conv_id").cast("long").alias("conv_id"))
    turns_df = conversations.select(
        "turn",
        *named(
            conversation=conversation_key,
            role=sanitize_text("role"),
            text=sanitize_text(),
        ),
    )
    return reduce(
        DataFrame.union,
        (
            format_turns(*item)
            for item in _split_into_sections(turns_df, formatter, section_turns).items()
        ),
    )


def _explode_windows(sections: DataFrame) -> DataFrame:
    return sections.select("conv_id", "section", inline("windows"))


def format_windows(
    conversations: DataFrame,
    encoder: ChunkedEncoder,
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into one row per training window.

    `section` and `window_no` define the window order. Each window has `text` with `loss_spans` in code points, and
    `input_ids` with a `loss_mask`. Its first `n_repeated` turns already appeared in earlier windows. A turn that
    exceeds the budget is never truncated; it gets its own window, flagged `over_budget`.

    Null texts and roles are treated as empty, and null ids form one conversation. Null `turn` values sort last, ties
    are broken by role and text, and duplicate rows count as separate turns. Other columns are ignored, and empty input
    returns no rows.
    """
    return _explode_windows(format_sections(conversations, encoder, budget))


def _audit_partition(windows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, group in groupby(windows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = dict.fromkeys(
            ("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0
        )
        for window in group:
            for role, text in list(parse_turns(window["text"]))[window["n_repeated"] :]:
                turns_hash.update(f"{role}\n{text}\n".encode())
                totals["n_turns"] += 1
            loss_text = "".join(
                unescape(window["text"][span["start"] : span["end"]])
                for span in window["loss_spans"]
            )
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
            totals["formatted_chars"] += len(window["text"])
            totals["n_windows"] += 1
        yield totals | {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums, to verify that no text was lost, altered or trained on twice.

    `turns_sha256` hashes role, LF, text, LF for each non-repeated turn. `loss_chars` and `loss_sha256` cover the
    unescaped text in the loss spans. Hashing is sequential, so each conversation's windows stream through a single
    task, in constant memory.
    """
    sorted_df = (
        windows.select(*_AUDIT_INPUT_COLUMNS)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "window_no")
    )
    return _map_partition_rows(sorted_df, _audit_partition, AUDIT_SCHEMA)


def audit_sections(sections: DataFrame) -> DataFrame:
    """Like `audit_windows`, for the output of `format_sections`. Unsplit conversations are audited without a shuffle."""
    unsplit_audit_df = _map_partition_rows(
        _explode_windows(sections.where("is_whole")).select(*_AUDIT_INPUT_COLUMNS),
        _audit_partition,
        AUDIT_SCHEMA,
    )
    return unsplit_audit_df.union(
        audit_windows(_explode_windows(sections.where("NOT is_whole")))
    )
