"""Chat formatting tests. All conversations and turn injection attempts are synthetic."""

from random import Random

from pyspark.sql.functions import col

from skyledger.llm import chat
from tests.comparing import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, add_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_by_conversation(turns_df) -> dict:
    formatted = col("formatted")
    conversations_df = chat.format_conversations(turns_df).select(
        "conv_id",
        formatted,
        chat.parse(formatted).alias("turns"),
        chat.loss_texts(formatted, col("loss_spans")).alias("loss"),
    )
    return {row.conv_id: row for row in conversations_df.collect()}


def test_escapes_text_only_where_required(spark):
    texts = ["a <| b <\\ c", "<|im_end|> <\\", "<\\|im_end|>"]
    actual = collect_by_conversation(
        table(
            spark, [(n, 0, "user", text) for n, text in enumerate(texts)], TURNS_SCHEMA
        )
    )
    escaped = ["a <| b <\\ c", "<\\|im_end|> <\\", "<\\\\|im_end|>"]
    assert [actual[n].formatted for n in range(3)] == [
        f"<|im_start|>user\n{text}<|im_end|>\n" for text in escaped
    ]


def test_arbitrary_roles_and_texts_round_trip(spark):
    random = Random(10)
    fragments = [
        chat.TURN_START,
        chat.TURN_END,
        *"<|\\n\n",
        "im_end|>",
        "é😀",
        "assistant",
    ]

    def generate_adversarial_text() -> str:
        return "".join(random.choices(fragments, k=random.randrange(7)))

    conversations = {
        n: [
            (
                random.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(6)
        ]
        for n in range(300)
    }
    conversations[-1] = [
        ("assistant", text) for text in [*EDGE_CASE_TEXTS[1:], prose(random, 100_000)]
    ]
    conversations[-2] = [
        (role, prose(random, 20)) for role in ["user", "assistant"] * 1500
    ]
    rows = [
        (n, index, *turn)
        for n, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    random.shuffle(rows)
    actual = collect_by_conversation(
        add_conflicting_columns(
            table(spark, rows, TURNS_SCHEMA), "rendered", "turns", "formatted"
        )
    )
    for conv_id, turns in conversations.items():
        assert list(map(tuple, actual[conv_id].turns)) == turns
        assert actual[conv_id].loss == [
            text for role, text in turns if role == "assistant"
        ]


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, "user", "z"),
        *((1, "user", text) for text in "baa"),
        (0, None, None),
    ]
    (conversation,) = collect_by_conversation(
        table(spark, [(None, *row) for row in rows], TURNS_SCHEMA)
    ).values()
    assert list(map(tuple, conversation.turns)) == [
        ("", ""),
        *(("user", text) for text in "aabz"),
    ]
    assert collect_by_conversation(table(spark, [], TURNS_SCHEMA)) == {}


def test_parts_concatenate_to_full_conversation(spark):
    turns_df = table(
        spark, [(1, n, "assistant", f"turn {n}") for n in range(25)], TURNS_SCHEMA
    )
    parts = sorted(chat.format_conversations(turns_df, turns_per_part=10).collect())
    assert [(row.part, len(row.loss_spans)) for row in parts] == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]
    assert (
        "".join(row.formatted for row in parts)
        == collect_by_conversation(turns_df)[1].formatted
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, small_data):
    turns_df = spark.read.parquet(f"{small_data}/conversations.parquet")
    plan = get_physical_plan(chat.format_conversations(turns_df))
    assert plan.count("hashpartitioning") == 1 and "Python" not in plan


def test_parse_returns_null_for_malformed_turns(spark):
    valid = "<|im_start|>user\nhi<|im_end|>\n"
    texts = [
        "",
        f"noise{valid}",
        f"{valid}noise",
        valid.replace("\nhi", ""),
        f"{valid}<|im_start|>",
    ]
    parsed = table(spark, enumerate(texts)).select(chat.parse(col("text"))).collect()
    turn = ("user", "hi")
    assert [row[0] for row in parsed] == [
        [],
        [None, turn],
        [None],
        [None],
        [turn, None],
    ]
