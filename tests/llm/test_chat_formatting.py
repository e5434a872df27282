import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cloakroom.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    extract_loss_texts,
    parse_turns,
    unescape,
)
from cloakroom.llm.queries import conversation_digests
from cloakroom.llm.reply_trees import format_best_branches
from tests.llm.corpus import generate_text, with_colliding_columns
from tests.support import create_df, collect_row_counts

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *CONTROL_STRINGS,
    "<",
    "[",
    "\\",
    "|end|>",
    "/s>",
    "INST]",
    "\n",
    "é𝒳",
    "$1",
    " ",
]


def generate_conversation_tree(conv_id, n_messages, max_parent_distance):
    """Generate a random tree where each reply's parent is at most `max_parent_distance` messages earlier."""
    rng = random.Random(conv_id or 0)
    return [
        (
            conv_id,
            message_id,
            (
                rng.randrange(max(message_id - max_parent_distance, 0), message_id)
                if message_id
                else None
            ),
            rng.choice(["user", "assistant", "<|message|>", None]),
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(5))) or None,
            rng.choice([0.0, 1.0, 2.0, None]),
        )
        for message_id in range(n_messages)
    ]


def best_paths(tree, n_branches):
    messages_by_id = {message[1]: message for message in tree}
    paths = []
    for leaf_id in messages_by_id.keys() - {message[2] for message in tree}:
        path = [messages_by_id[leaf_id]]
        while path[0][2] in messages_by_id:
            path.insert(0, messages_by_id[path[0][2]])
        mean_score = sum(message[5] or 0 for message in path) / len(path)
        paths.append((-mean_score, -len(path), leaf_id, path))
    return [path for *_, path in sorted(paths)[:n_branches]]


def test_escape_round_trips_and_leaves_no_control_strings(spark):
    rng = random.Random(0)
    texts = [
        ("".join(rng.choices(FRAGMENTS, k=rng.randrange(8))),) for _ in range(3_000)
    ]
    escaped_col = escape(F.col("text"))
    result_df = create_df(spark, texts, "text string").select(
        "text", escaped_col, unescape(escaped_col)
    )
    for text, escaped_text, unescaped_text in result_df.collect():
        assert unescaped_text == text
        assert not any(control in escaped_text for control in CONTROL_STRINGS)
    plain_text = r"a < b \ [1] <\p>"
    assert spark.range(1).select(escape(F.lit(plain_text))).first()[0] == plain_text


def test_best_branches_match_brute_force(spark, no_broadcasts):
    # These messages, like those in the random trees, are synthetic test data.
    star_tree = [(4, i, 0 if i else None, "user", "hi", i % 7.0) for i in range(150)]
    orphans = [(5, 1, 99, "user", "lost", 1.0), (5, 2, 1, "assistant", "found", 1.0)]
    trees = [
        generate_conversation_tree(None, 40, 6),
        generate_conversation_tree(1, 17, 1),
        generate_conversation_tree(2, 1, 1),
    ]
    trees += [star_tree, orphans]
    cycle = [
        (6, message_id, parent_id, "user", "", 0.0)
        for message_id, parent_id in ((1, 2), (2, 1), (3, 1))
    ]
    rows = [message for tree in [*trees, orphans, cycle] for message in tree]

    result_df = format_best_branches(
        with_colliding_columns(create_df(spark, rows, MESSAGES_SCHEMA), "rank"), 3
    )
    formatted_col = F.col("formatted")
    parsed_df = result_df.select(
        "conv_id",
        "rank",
        parse_turns(formatted_col),
        extract_loss_texts(formatted_col, F.col("loss_spans")),
    )
    assert {(row[0], row[1]): (row[2], row[3]) for row in parsed_df.collect()} == {
        (path[0][0], rank): (
            [(role or "", text or "") for *_, role, text, _ in path],
            [text or "" for *_, role, text, _ in path if role == "assistant"],
        )
        for tree in trees
        for rank, path in enumerate(best_paths(tree, 3), start=1)
    }


@pytest.mark.parametrize("n_turns", [0, 7])
def test_conversation_turns_round_trip_in_order(spark, n_turns, capsys):
    # Synthetic turns, listed in the expected output order.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 5, "assistant", generate_text("very long", 60_000, "de")),
        (1, 5, None, ""),
        (1, 9, "assistant", None),
        (1, None, "assistant", "𝒳\n"),
    ][:n_turns]
    digests_df = conversation_digests(
        with_colliding_columns(create_df(spark, turns[::-1], TURNS_SCHEMA), "score")
    )
    digests_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)

    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
    loss_text = "".join(text or "" for _, _, role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    expected = (
        [(1, n_turns, transcript_digest, len(loss_text), loss_digest)] if turns else []
    )
    assert list(collect_row_counts(digests_df.drop("formatted_chars"))) == expected
