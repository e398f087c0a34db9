"""Format conversations as training windows that fit a token budget.

A turn is rendered as ``<|im_start|>role``, a newline, its text, and ``<|im_end|>``. Every ``<|`` in
the text is escaped with a backslash between the two characters to prevent special token injection.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, islice
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.bpe import BytePairTokenizer
from tallyhouse.llm.columns import clean_text

SYSTEM, ASSISTANT = "system", "assistant"
OPENING, CLOSING = "<|im_start|>", "<|im_end|>\n"
TURNS_PER_PART = 1024

_WINDOW_SCHEMA = (
    "conv_id long, part long, window long, text string, n_tokens long, n_repeated int, "
    "loss_spans array<struct<start: long, end: long>>"
)
_TURN_PATTERN = re.compile(
    f"{re.escape(OPENING)}(.*?)\n(.*?){re.escape(CLOSING)}", re.DOTALL
)
# Why a turn is in a part: carried-over system turn, history from the previous part, or its own turn.
_RETAINED, _HISTORY, _OWN = range(3)
_MAX_TURN = 2**63 - 1
_ROWS_PER_BATCH = 1000


def format_conversations(
    turns: DataFrame,
    tokenizer: BytePairTokenizer,
    token_budget: int = 1024,
    history_turns: int = 2,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Pack ``conv_id, turn, role, text`` rows into windows, ordered by ``part`` and ``window``.

    Each window holds as many whole turns as fit ``token_budget``, found using prefix sums of token
    counts. Later windows start with context: the conversation's first system turn, plus up to
    ``history_turns`` preceding turns that take at most half of the budget. ``n_repeated`` counts
    these context turns. ``loss_spans`` are the character ranges of the remaining assistant texts,
    so each is a training target exactly once. Oversized turns are never truncated, so their
    window's ``n_tokens`` exceeds the budget.

    Long conversations are split into parts of ``turns_per_part`` turn numbers and formatted in
    parallel. The windows of a part are contiguous within a single partition.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    if token_budget < 1 or not 0 <= history_turns < turns_per_part:
        raise ValueError(
            "expected a positive budget, and less history than a part has turns"
        )
    schema = StructType.fromDDL(_WINDOW_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def format_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (
            {
                "conv_id": conv_id,
                "part": part,
                "window": window_idx,
                **_render_window(*window),
            }
            for (conv_id, part), part_turns in groupby(
                _render_turns(batches, tokenizer), attrgetter("place")
            )
            for window_idx, window in enumerate(
                _build_windows(
                    part_turns, token_budget, history_turns, 2 * turns_per_part
                )
            )
        )
        while rows := list(islice(windows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        _partition_turns(turns, history_turns, turns_per_part)
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", "reason", "turn", "role", "text")
        .mapInArrow(format_partition, schema)
    )


def escape_special_tokens(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape_special_tokens(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(window: str) -> list[tuple[str, str]]:
    """Parse a rendered window back into ``(role, text)`` pairs."""
    return [
        (unquote(role), unescape_special_tokens(text))
        for role, text in _TURN_PATTERN.findall(window)
    ]


class _Turn(NamedTuple):
    place: tuple[int | None, int]
    reason: int
    role: str
    written: str
    tokens: int


def _partition_turns(
    turns: DataFrame, history_turns: int, turns_per_part: int
) -> DataFrame:
    """Assign each turn to a part, and copy in the context turns each part needs from earlier ones."""
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN))
    offset_in_part = F.pmod("turn", F.lit(turns_per_part))
    assigned = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        turn_number.alias("turn"),
        clean_text("role").alias("role"),
        clean_text().alias("text"),
        F.lit(_OWN).alias("reason"),
    ).withColumn(
        "part",
        F.call_function("div", F.col("turn") - offset_in_part, F.lit(turns_per_part)),
    )
    history = assigned.where(offset_in_part >= turns_per_part - history_turns)
    history = history.withColumns(
        {"part": F.col("part") + 1, "reason": F.lit(_HISTORY)}
    )

    system_turns = assigned.where(F.col("role") == SYSTEM).groupBy(
        F.col("conv_id").alias("of")
    )
    system_turns = system_turns.agg(
        F.min(F.struct("part", "turn", "role", "text")).alias("first")
    )
    join_condition = [
        F.col("conv_id").eqNullSafe(F.col("of")),
        F.col("part") > F.col("first.part"),
    ]
    retained = (
        assigned.select("conv_id", "part").distinct().join(system_turns, join_condition)
    )
    retained = retained.select(
        "conv_id", "part", "first.turn", "first.role", "first.text"
    )
    return assigned.unionByName(history).unionByName(
        retained.withColumn("reason", F.lit(_RETAINED))
    )


def _render_turns(
    batches: Iterable[pa.RecordBatch], tokenizer: BytePairTokenizer
) -> Iterator[_Turn]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
            texts = [
                f"{OPENING}{quote(row['role'])}\n{escape_special_tokens(row['text'])}{CLOSING}"
                for row in rows
            ]
            token_counts = tokenizer.encode(pa.array(texts)).value_lengths().to_pylist()
            for row, text, count in zip(rows, texts, token_counts):
                yield _Turn(
                    (row["conv_id"], row["part"]),
                    row["reason"],
                    row["role"],
                    text,
                    count,
                )


def _build_windows(
    part_turns: Iterator[_Turn], token_budget: int, history_turns: int, batch_size: int
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield ``(context_turns, new_turns)`` for each window of a part."""
    system_turn, turns = None, []
    while batch := list(islice(part_turns, batch_size)):
        if batch[0].reason == _RETAINED:
            system_turn = batch.pop(0)
        turns = turns[max(0, len(turns) - history_turns) :]
        start = len(turns) + sum(turn.reason == _HISTORY for turn in batch)
        turns += batch
        token_offsets = [0, *accumulate(turn.tokens for turn in turns)]
        while start < len(turns):
            available_tokens = token_budget - (system_turn.tokens if system_turn else 0)
            min_offset = max(
                token_offsets[start] - token_budget // 2,
                token_offsets[start + 1] - available_tokens,
            )
            history_start = bisect_left(
                token_offsets, min_offset, max(0, start - history_turns), start
            )
            end = max(
                start + 1,
                bisect_right(
                    token_offsets, token_offsets[history_start] + available_tokens
                )
                - 1,
            )
            context_turns, new_turns = turns[history_start:start], turns[start:end]
            if system_turn:
                context_turns = [
                    system_turn,
                    *(
                        turn
                        for turn in context_turns
                        if turn.written != system_turn.written
                    ),
                ]
            yield context_turns, new_turns
            system_turn = system_turn or next(
                (turn for turn in new_turns if turn.role == SYSTEM), None
            )
            start = end


def _render_window(context_turns: list[_Turn], new_turns: list[_Turn]) -> dict:
    turns = context_turns + new_turns
    end_offsets = list(accumulate(len(turn.written) for turn in turns))[
        len(context_turns) :
    ]
    header_length = len(f"{OPENING}{ASSISTANT}\n")
    return {
        "text": "".join(turn.written for turn in turns),
        "n_tokens": sum(turn.tokens for turn in turns),
        "n_repeated": len(context_turns),
        "loss_spans": [
            {
                "start": end - len(turn.written) + header_length,
                "end": end - len(CLOSING),
            }
            for turn, end in zip(new_turns, end_offsets)
            if turn.role == ASSISTANT
        ],
    }
