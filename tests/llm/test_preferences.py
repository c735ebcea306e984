"""Test preference pair formatting on synthetic conversations."""

from tests.llm import corpora
from tests.llm.corpora import table
from tests.support import collect_sorted_rows
from tripyard.llm.preferences import ChatTemplate, format_preferences

TURNS = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
MINIMAL_TEMPLATE = ChatTemplate("[", "]", ";", trained_role="a", missing_role="?")


def make_conversation(conv_id: int | None, *turns: str, first: int = 0) -> list[tuple]:
    return [(conv_id, n, *turn.split(":")) for n, turn in enumerate(turns, first)]


def build_preference_pairs(
    spark, chosen, rejected, template=MINIMAL_TEMPLATE, **options
):
    turn_dfs = (
        corpora.with_conflicting_columns(table(spark, TURNS, t))
        for t in (chosen, rejected)
    )
    return format_preferences(*turn_dfs, template, **options)


def test_common_prefix_is_prompt_and_loss_mask_covers_only_replies(spark):
    prompt_turns = ("user:Hi", "assistant:Hello", "user:2+2?")
    chosen = make_conversation(
        1, *prompt_turns, "assistant:4 😀", "user:Thanks", "assistant:Bye"
    )
    rejected = make_conversation(
        1, *prompt_turns, "assistant:5", "user:Thanks", first=10
    )
    pairs = build_preference_pairs(spark, chosen[::-1], rejected, ChatTemplate())
    [pair] = pairs.collect()
    assert (pair.part, pair.n_prompt_turns, pair.trainable) == (0, 3, True)
    assert pair.prompt == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert pair.rejected == (
        "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nThanks<|im_end|>\n"
    )
    target_texts = [pair.chosen[start:end] for start, end in pair.chosen_mask]
    assert target_texts == ["4 😀<|im_end|>\n", "Bye<|im_end|>\n"]
    assert [pair.rejected[start:end] for start, end in pair.rejected_mask] == [
        "5<|im_end|>\n"
    ]
    corpora.assert_no_python_udfs(pairs)


def test_handles_identical_missing_null_tied_and_duplicate_turns(spark):
    edge_cases = [
        (5, None, None, None),
        (5, 1, "u", "y"),
        (5, 1, "u", "x"),
        (5, 1, "u", "x"),
    ]
    chosen = [
        *make_conversation(1, "u:q", "a:r"),
        *make_conversation(2, "u:q", "a:r"),
        *make_conversation(3, "a:r"),
        *edge_cases,
    ]
    rejected = [
        *make_conversation(1, "u:q", "a:r"),
        *make_conversation(2, "u:q"),
        *make_conversation(4, "a:r"),
        *edge_cases[:3],
    ]
    pairs = build_preference_pairs(
        spark,
        chosen + make_conversation(None, "a:r"),
        rejected + make_conversation(None, "a:s"),
    )
    assert collect_sorted_rows(
        pairs, "conv_id", "prompt", "chosen", "rejected", "trainable"
    ) == [
        (1, "[u]q;[a]r;", "", "", False),
        (2, "[u]q;", "[a]r;", "", False),
        (3, "", "[a]r;", "", False),
        (4, "", "", "[a]r;", False),
        (5, "[?];[u]x;[u]y;", "", "", False),
        (None, "", "[a]r;", "[a]s;", True),
    ]


def test_oversized_pair_is_split_losslessly(spark):
    turns = [f"{'ua'[n % 2]}:{n}" for n in range(400)] + ["a:" + "long " * 20_000]
    chosen = make_conversation(1, *turns)
    rejected = make_conversation(1, *turns[:151], "a:other", *turns[152:300])
    [unsplit] = build_preference_pairs(spark, chosen, rejected).collect()
    parts = (
        build_preference_pairs(spark, chosen, rejected, max_row_bytes=200_000)
        .orderBy("part")
        .collect()
    )
    assert len(parts) > 5
    assert sum(part.n_prompt_turns for part in parts) == unsplit.n_prompt_turns == 151
    for column in ("prompt", "chosen", "rejected"):
        assert "".join(part[column] for part in parts) == unsplit[column]


def test_empty_input_returns_no_pairs(spark):
    assert build_preference_pairs(spark, [], []).collect() == []
