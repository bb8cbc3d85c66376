"""Tests for reconstructing threads from quoted text alone. All messages are synthetic."""

import random
import re
import textwrap
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tallyglass.llm.quotations import to_conversations, link_replies, parse_message
from tests.llm.corpora import generate_words
from tests.support import assert_rows, table

MESSAGE_SCHEMA = (
    "message_id bigint, sent bigint, role string, text string, level string"
)


def quote_text(text: str) -> str:
    return textwrap.indent(text, "> ", lambda line: True)


def test_parses_quote_levels_attributions_and_wrapped_lines():
    quote = "On Monday, Bo wrote:\r\n> Al wrote:\n>> Is the\n> > SHOP open? Who knows\n> Yes.\n\n"
    content, passages = parse_message(quote + "  Thanks!\n\n> Bye\nAs Cy wrote:\nno")
    assert content == "  Thanks!\n\nAs Cy wrote:\nno"
    assert [passage[1:] for passage in passages] == [
        (2, 4),
        (2, 2),
        (1, 1),
        (0, 1),
        (1, 1),
        (0, 4),
    ]
    assert passages[0][0] == parse_message("Is the shop open?").passages[0][0]


@given(st.text("aBß語_1 \t\xa0,«.!?。！", max_size=40))
def test_passage_depends_only_on_sentence_words(line):
    sentences = [
        re.findall(r"\w+", sentence)
        for sentence in re.split(r"[.!?]\s|[。！？]", line.casefold())
    ]
    normalised = list(dict.fromkeys(" ".join(words) for words in sentences if words))
    passages = parse_message(line).passages
    assert passages == parse_message("\n\n".join(normalised)).passages
    assert [word_count for _, _, word_count in passages] == [
        len(re.findall("語|[^語 ]+", sentence)) for sentence in normalised
    ]


def test_reconstructs_chain_star_and_random_tree_threads(spark, either_route):
    rng = random.Random(5)
    bodies = {}
    messages = {}
    expected = {}
    chain = range(29)
    star = [30] * 49
    tree = [rng.randrange(80, message_id) for message_id in range(81, 120)]
    for message_id, parent_id in enumerate([None, *chain, None, *star, None, *tree]):
        bodies[message_id] = " ".join(
            " ".join(generate_words(rng, 9)) + "."
            for _ in range(2000 if message_id == 5 else 3)
        )
        if parent_id is None:
            messages[message_id], expected[message_id] = bodies[message_id], (
                None,
                message_id,
                0,
            )
            continue
        grandparent_id, root_id, depth = expected[parent_id]
        nested_quote = (
            "" if grandparent_id is None else quote_text(bodies[grandparent_id]) + "\n"
        )
        excerpt = textwrap.fill(bodies[parent_id].split(". ", rng.randrange(2))[-1], 30)
        messages[message_id] = "\n".join(
            rng.sample(
                [
                    bodies[message_id],
                    "Someone wrote:\n" + quote_text(nested_quote + excerpt),
                ],
                2,
            )
        )
        expected[message_id] = (parent_id, root_id, depth + 1)

    rows = link_replies(
        table(
            spark,
            MESSAGE_SCHEMA,
            [
                (message_id, message_id // 2, "user", text, "x")
                for message_id, text in messages.items()
            ],
        )
    ).collect()
    actual = [
        (row.message_id, row.content, row.parent_id, row.conversation_id, row.depth)
        for row in rows
    ]
    assert_rows(
        actual,
        [
            (message_id, bodies[message_id], *expected[message_id])
            for message_id in messages
        ],
    )
    turns = {row.message_id: row.turn for row in rows}
    assert all(
        row.turn > turns[row.parent_id] for row in rows if row.parent_id is not None
    )
    assert sorted(row.turn for row in rows if row.conversation_id == 30) == list(
        range(50)
    )


def test_links_short_quotes_unless_source_is_ambiguous(spark, either_route):
    # Synthetic test messages.
    messages = [
        ("Shall we meet on Monday?", None),
        ("> Shall we meet on Monday?\nWhy not?", 0),
        ("> > Shall we meet on Monday?\n> Why not?\nThen it is settled.", 1),
        ("Why not?", None),
        ("> Why not?\nTwo have asked that by now.", None),
        ("明天我们去哪里？", None),
        ("明天我们去哪里？", None),
        ("> 明天我们去哪里？\n好。", 6),
        ("> 好。\nありがとう。", 7),
    ]
    rows = [(-sent, sent, "user", text, "x") for sent, (text, _) in enumerate(messages)]
    linked_df = link_replies(table(spark, MESSAGE_SCHEMA, rows))
    assert_rows(
        linked_df.selectExpr("sent", "-parent_id"),
        [(sent, parent) for sent, (_, parent) in enumerate(messages)],
    )


def test_handles_duplicate_missing_and_invalid_quote_sources(spark):
    rows = [
        (1, 10, "user", "How do I bake bread?", "food"),
        (2, 20, "user", "How do I bake bread?", "food"),
        (3, 25, "user", "How do I bake bread?", "cars"),
        (4, 30, "assistant", "> how do i bake bread\nWith flour.", "food"),
        (
            5,
            40,
            None,
            "> > How do I bake bread?\n> A message that was lost.\nAgreed.",
            "food",
        ),
        (6, 5, "user", "> How do I bake bread?\nSent too early.", "food"),
        (7, None, "user", "> With flour.\nA short quote with one original.", "food"),
        (8, 50, "user", "> It quotes only itself.\nIt quotes only itself.", None),
        (9, 60, "user", None, None),
        (10, 60, "user", "", None),
        (None, 70, "user", "No id.", None),
    ]
    linked_df = link_replies(
        table(spark, MESSAGE_SCHEMA, [*rows, rows[3]]), scope="level"
    )
    assert linked_df.count() == 10
    assert_rows(
        linked_df.filter("depth > 0").select(
            "message_id", "parent_id", "quote_level", "turn"
        ),
        [(4, 2, 1, 1), (5, 2, 2, 2), (7, 4, 1, 3)],
    )
    conversations_df = to_conversations(linked_df, turns_per_row=2).filter(
        "conversation_id IN (2, 9)"
    )
    expected = [(2, 0, ["How do I bake bread?", "With flour."]), (9, 0, [None])]
    expected += [(2, 1, ["Agreed.", "A short quote with one original."])]
    assert_rows(
        conversations_df.select("conversation_id", "part", "messages.content"), expected
    )


def test_links_quotes_truncated_mid_sentence(spark):
    rng = random.Random(8)
    first_words, second_words, unmatched_words = (
        generate_words(rng, size) for size in (14, 30, 40)
    )
    messages = [
        (" ".join(first_words), None),
        (f"> {' '.join(first_words[:9])}\n{' '.join(second_words)}", 0),
        (
            f"> > {' '.join(first_words)}\n> [...] {' '.join(second_words[8:19])} [...]\nNearer than the whole quote.",
            1,
        ),
        (
            f"> {' '.join(unmatched_words + first_words[:6])}\nOnly a turn of phrase is shared.",
            None,
        ),
    ]
    linked_df = link_replies(
        table(
            spark,
            MESSAGE_SCHEMA,
            [(i, i, "user", message[0], "x") for i, message in enumerate(messages)],
        )
    )
    assert_rows(
        linked_df.select("message_id", "parent_id"),
        [(i, message[1]) for i, message in enumerate(messages)],
    )


def test_parents_match_brute_force_search(spark):
    rng = random.Random(9)
    rows = []
    bodies = []
    expected = []
    sentences = [
        " ".join(generate_words(rng, rng.randrange(3, 9))) + "." for _ in range(60)
    ]
    for message_id in range(120):
        body, *quotes = (rng.sample(sentences, rng.randrange(3)) for _ in range(3))
        scores = Counter()
        for level, quote in enumerate(quotes, 1):
            for sentence in quote:
                source_ids = [
                    earlier_id
                    for earlier_id in range(message_id)
                    if sentence in bodies[earlier_id]
                ]
                scores.update(
                    {
                        (level, source_id): len(sentence.split())
                        for source_id in source_ids[-1:]
                    }
                )
        best_match = max(
            scores,
            key=lambda candidate: (-candidate[0], scores[candidate], candidate[1]),
            default=(None, None),
        )
        lines = [
            ">" * level + sentence
            for level, part in enumerate([body, *quotes])
            for sentence in part
        ]
        rows.append((message_id, message_id // 3, "user", "\n".join(lines), "x"))
        bodies.append(body)
        expected.append((message_id, *best_match))
    assert_rows(
        link_replies(table(spark, MESSAGE_SCHEMA, rows)).select(
            "message_id", "quote_level", "parent_id"
        ),
        expected,
    )
