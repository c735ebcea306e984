"""Preference pairs from chosen and rejected conversations, in built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.frames import AliasedInput, byte_count
from tripyard.operators.relational import join_lookup
from tripyard.scratch import materialize

MAX_ROW_BYTES = 16 * 2**20
TURN_OVERHEAD_BYTES = 2_048
SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn reads before_role, role, after_role, text, after_text. The default is ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.after_text))

    def render(self, turns: Column) -> Column:
        written = F.transform(
            turns, lambda turn: F.concat(self.header(turn), self.body(turn))
        )
        return F.array_join(written, "")

    def loss_mask(self, turns: Column) -> Column:
        """The code point spans of the rendering that the trained role wrote, with its end marks."""

        def advance(state: Column, turn: Column) -> Column:
            start = state["end"] + F.length(self.header(turn))
            end = start + F.length(self.body(turn))
            span = F.struct(start.alias("start"), end.alias("end"))
            with_turn = F.array_append(state["spans"], span)
            spans = F.when(turn["role"] == self.trained_role, with_turn).otherwise(
                state["spans"]
            )
            return F.struct(end.alias("end"), spans.alias("spans"))

        nothing = F.array().cast("array<struct<start: int, end: int>>").alias("spans")
        return F.aggregate(turns, F.struct(F.lit(0).alias("end"), nothing), advance)[
            "spans"
        ]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    max_row_bytes: int = MAX_ROW_BYTES,
) -> DataFrame:
    """Render the turns that two conversations begin with as `prompt`, and the rest of each apart.

    Both tables have conv_id, turn, role and text. Turns are compared in order by role and text. The
    result has `conv_id`, `part`, `n_prompt_turns`, `prompt`, the completions `chosen` and
    `rejected`, their loss masks `chosen_mask` and `rejected_mask` (see `ChatTemplate.loss_mask`)
    and `trainable`: both completions have something to learn from. Other columns are ignored.

    A pair is one row with part 0. One of more than `max_row_bytes` is cut at turn numbers into
    several parts, whose prompts and completions join up in order, so that no task holds it whole.

    A null text is empty and a null role is `missing_role`. Null turn numbers come first, equal ones
    are ordered by role and text, and repeated rows count once. Rows with a null conv_id form one
    conversation. A missing side is empty, and equal conversations are all prompt; such pairs are
    returned, but are not trainable.
    """
    turns = _normalize_turns(chosen, "chosen", template).unionByName(
        _normalize_turns(rejected, "rejected", template)
    )
    turn = F.struct("turn", "role", "text")
    gathered = (
        F.sort_array(F.collect_set(F.when(F.col("side") == side, turn)))
        for side in SIDES
    )
    pairs = _split_oversized_pairs(turns, max_row_bytes).groupBy(
        "conversation", "part", "is_cut"
    )
    pairs = pairs.agg(
        *(side_turns.alias(side) for side, side_turns in zip(SIDES, gathered))
    )

    alike = F.zip_with(
        *SIDES,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    pairs = pairs.withColumn("fork", F.array_position(alike, False).cast("int"))
    forked = pairs.filter("is_cut AND fork > 0")
    forks = forked.groupBy("conversation").agg(F.min("part").alias("at"))
    shared = (
        F.when(F.col("part") > F.col("at"), 0)
        .when(F.col("fork") > 0, F.col("fork") - 1)
        .otherwise(F.size("chosen"))
    )
    pairs = join_lookup(pairs, materialize(forks), ["conversation"]).withColumn(
        "shared", shared
    )

    shared = F.col("shared")
    rests = {side: F.slice(side, shared + 1, F.size(side)) for side in SIDES}
    return pairs.select(
        "conversation.conv_id",
        "part",
        shared.alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, shared)).alias("prompt"),
        *(template.render(rest).alias(side) for side, rest in rests.items()),
        *(
            template.loss_mask(rest).alias(f"{side}_mask")
            for side, rest in rests.items()
        ),
    ).withColumn(
        "trainable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    )


def _normalize_turns(table: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    given = AliasedInput(table)
    return given.rows.select(
        F.struct(given["conv_id"].alias("conv_id")).alias("conversation"),
        F.lit(side).alias("side"),
        given["turn"].alias("turn"),
        F.coalesce(given["role"], F.lit(template.missing_role)).alias("role"),
        F.coalesce(given["text"], F.lit("")).alias("text"),
    )


def _split_oversized_pairs(turns: DataFrame, max_row_bytes: int) -> DataFrame:
    """Add `is_cut` and `part`. An oversized pair is cut where its turn numbers divide it evenly."""
    size = F.sum(byte_count(F.col("text")) + TURN_OVERHEAD_BYTES)
    number = F.col("turn").cast("double")
    extents = turns.groupBy("conversation").agg(
        F.ceil(size / max_row_bytes).alias("parts"),
        F.min(number).alias("first"),
        (F.max(number) - F.min(number) + 1).alias("span"),
    )
    measured = join_lookup(
        turns, materialize(extents.filter("parts > 1")), ["conversation"]
    )
    part = F.floor((number - F.col("first")) / F.col("span") * F.col("parts")).cast(
        "int"
    )
    return measured.withColumns(
        {"part": F.coalesce(part, F.lit(0)), "is_cut": F.isnotnull("parts")}
    )
