"""Tests for building chat training examples. The inline chat turns are synthetic."""

import random

from pyspark.sql import functions as F

from martwright.llm import chat
from martwright.llm.chat import (
    expand_conversations,
    build_example_layout,
    parse_turns,
    extract_loss_text,
)
from martwright.llm.tables import read_table
from tests.llm.support import get_physical_plan
from tests.support.rows import collect_records, make_df, collect_sorted_tuples

SCHEMA = "conv_id long, turn long, role string, text string"


def decode_examples(examples_df) -> dict[tuple, tuple[list[tuple], str]]:
    rows = collect_records(
        examples_df.withColumns(
            {"turns": parse_turns("text"), "loss": extract_loss_text()}
        )
    )
    return {
        (row["conv_id"], row["example_no"]): (
            [(turn["role"], turn["text"]) for turn in row["turns"]],
            row["loss"],
        )
        for row in rows
    }


def expected_prefixes(rows: list[tuple]) -> dict[tuple, tuple[list[tuple], str]]:
    """Return the expected ``decode_examples`` output for rows already sorted by turn."""
    examples, history = {}, {}
    for conv_id, _, role, text in rows:
        turns = history[conv_id] = [*history.get(conv_id, []), (role, text)]
        if role == "assistant":
            examples[conv_id, sum(role == "assistant" for role, _ in turns) - 1] = (
                turns,
                text,
            )
    return examples


def test_each_reply_yields_example_with_loss_on_that_reply_only(spark):
    rows = [
        (1, 0, "user", "Hi 🙂"),
        (1, 1, "assistant", "## Yes"),
        (1, 2, "user", "Bye"),
        (1, 3, "assistant", "No"),
    ]
    first_text = "### user: Hi 🙂</turn>\n### assistant: #\\# Yes</turn>\n"
    second_text = first_text + "### user: Bye</turn>\n### assistant: No</turn>\n"
    examples_df = expand_conversations(make_df(spark, reversed(rows), SCHEMA))
    assert collect_sorted_tuples(
        examples_df,
        "example_no",
        "n_turns",
        "is_last",
        "text",
        "loss_start",
        "loss_length",
    ) == [
        (0, 2, False, first_text, first_text.index("#\\#"), 7),
        (1, 4, True, second_text, second_text.index("No"), 2),
    ]


def test_sample_corpus_round_trips_with_one_shuffle_and_no_python_udfs(spark, corpus):
    turns_df = read_table(spark, corpus, "conversations")
    examples_df = expand_conversations(turns_df)
    assert get_physical_plan(examples_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(examples_df)
    assert decode_examples(examples_df) == expected_prefixes(
        collect_sorted_tuples(turns_df, *turns_df.columns)
    )


def test_escaping_prevents_delimiter_injection_in_text_and_role(spark):
    rng = random.Random(1)
    fragments = [
        "#",
        "### ",
        "assistant",
        ": ",
        ":",
        "<",
        "/turn>",
        "</turn>\n",
        "\\",
        "\n",
        "\r",
        "$1",
        "é🙂",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            turn // 6,
            turn,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for turn in range(1_200)
    ]
    rows.append((999, 0, "assistant", "\\#" * 200_000))
    examples_df = expand_conversations(make_df(spark, rows, SCHEMA))
    assert decode_examples(examples_df) == expected_prefixes(rows)
    for text, n_turns in collect_sorted_tuples(examples_df, "text", "n_turns"):
        assert text.count("###") == text.count("</turn>") == n_turns


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
        (1, 1, "assistant", None),
        (None, 0, None, "alone"),
    ]
    turns_df = make_df(spark, rows, SCHEMA).withColumns(
        {"escaped": F.lit(1), "end": F.lit(1)}
    )
    prompt = [("user", "a"), ("user", "b")]
    reply = ("assistant", "")
    answered = {(1, 0): ([*prompt, reply], ""), (1, 1): ([*prompt, reply, reply], "")}
    unanswered = {
        (1, 2): ([*prompt, reply, reply, ("user", "last")], ""),
        (None, 0): ([("", "alone")], ""),
    }
    assert decode_examples(expand_conversations(turns_df)) == answered
    assert (
        decode_examples(expand_conversations(turns_df, keep_unanswered=True))
        == answered | unanswered
    )
    assert expand_conversations(turns_df.limit(0)).count() == 0


def test_skewed_conversation_with_duplicates_matches_reference(
    spark, huge, monkeypatch
):
    monkeypatch.setattr(chat, "_REPEATS_PER_RUN", 2)
    distinct_rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"## {turn}") for turn in range(40)
    ]
    rows = [
        *(row for row in distinct_rows for _ in range(1 + row[1] % 5)),
        (2, 0, "assistant", "alone"),
    ]
    assert decode_examples(
        expand_conversations(make_df(spark, reversed(rows), SCHEMA))
    ) == expected_prefixes(rows)


def test_layout_distributes_skewed_conversation_across_partitions(spark):
    num_skewed_turns, turn_pair = (
        100_000,
        "### user: ok</turn>\n### assistant: ok</turn>\n",
    )
    turns_df = spark.range(3 * num_skewed_turns).selectExpr(
        f"if(id < {num_skewed_turns}, 0, id div 4) as conv_id",
        "id as turn",
        "if(id % 2 = 0, 'user', 'assistant') as role",
    )
    layout_df = build_example_layout(
        turns_df.withColumn("text", F.lit("ok"))
    ).withColumn("task", F.spark_partition_id())
    is_valid = f"end = (example_no + 1) * {len(turn_pair)} and n_turns = 2 * example_no + 2 and loss_length = 2"
    partition_counts_df = (
        layout_df.where("conv_id = 0")
        .groupBy("task")
        .agg(F.count_if(F.expr(is_valid)).alias("examples"))
    )
    example_counts = [
        count for (count,) in collect_sorted_tuples(partition_counts_df, "examples")
    ]
    assert (
        sum(example_counts) == num_skewed_turns // 2
        and max(example_counts) < sum(example_counts) / 2
    )
