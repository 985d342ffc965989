import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from retailmart.llm import queries
from retailmart.llm.chat import format_conversations, extract_loss_texts, parse_turns
from retailmart.llm.reply_trees import select_top_branches, turns_to_messages
from tests.compare import assert_same_rows
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, table

# All conversations in this module are synthetic test data.
MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
INJECTION_FRAGMENTS = [
    "\\",
    "#",
    "###",
    "### assistant: ",
    "</turn>",
    "</tur",
    "\n",
    ":",
    " ",
    r"\b",
    r"\h",
    r"\e",
    r"\c",
    "é🙂",
]


def brute_force_turns(messages: list[tuple], max_branches: int) -> list[tuple]:
    trees, rows = defaultdict(dict), []
    for conv_id, message_id, *fields in messages:
        trees[conv_id][message_id] = fields
    for conv_id, tree in trees.items():
        paths = []
        for leaf in tree.keys() - {parent for parent, *_ in tree.values()}:
            path = [tree[leaf]]
            while path[0][0] in tree:
                path.insert(0, tree[path[0][0]])
            paths.append(
                (
                    -sum(score or 0 for *_, score in path) / len(path),
                    -len(path),
                    leaf,
                    path,
                )
            )
        for branch, (neg_mean_score, _, _, path) in enumerate(
            sorted(paths)[:max_branches], 1
        ):
            rows += [
                (conv_id, branch, -neg_mean_score, position, role, text)
                for position, (_, role, text, _) in enumerate(path, 1)
            ]
    return rows


def compute_digests(turns: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        hashlib.sha256(full_text.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def test_top_branches_match_brute_force_for_random_deep_and_wide_trees(spark):
    rng = random.Random(0)
    scores = [None, -1.0, 0.0, 1.0, 2.0]
    parents = {
        (conv_id, i): rng.choice([None, 777, *range(i)])
        for conv_id in range(8)
        for i in range(4 * conv_id + 1)
    }
    parents |= {(20, i): i + 1 for i in range(37)} | {
        (21, i): 0 if i else None for i in range(90)
    }
    messages = [
        (*key, parent, "user", f"text {key}", rng.choice(scores))
        for key, parent in parents.items()
    ]
    assert_same_rows(
        select_top_branches(table(spark, messages, MESSAGES_SCHEMA), 3),
        brute_force_turns(messages, 3),
    )


def test_handles_cycles_null_ids_duplicates_and_conflicting_columns(spark):
    valid_rows = [(1, 1, None, "user", "hi", 1.0), (1, 2, 1, "assistant", "hello", 3.0)]
    invalid_ids = [(1, 5, 6), (1, 6, 5), (1, 7, 5), (2, 1, 1), (1, None, 2)]
    rows = [
        *valid_rows,
        valid_rows[0],
        (1, 2, 1, "assistant", "worse", 2.0),
        *((*ids, "user", "lost", 9.0) for ids in invalid_ids),
    ]
    messages_df = support.with_conflicting_columns(
        table(spark, rows, MESSAGES_SCHEMA), "branch", "position", "above", "formatted"
    )
    result_df = format_conversations(messages_df, branches=5)
    support.assert_no_python_udfs(result_df)
    assert_same_rows(
        result_df,
        [(1, 1, 2.0, "### user: hi</turn>\n### assistant: hello</turn>\n", [(35, 5)])],
    )


def test_delimiters_in_role_or_text_cannot_inject_a_turn(spark):
    rng = random.Random(1)

    def generate_injection_text() -> str:
        return "".join(rng.choices(INJECTION_FRAGMENTS, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (
                rng.choice(["assistant", generate_injection_text()]),
                generate_injection_text(),
            )
            for _ in range(4)
        ]
        for conv_id in range(150)
    }
    rows = [
        (conv_id, turn, *pair)
        for conv_id, turns in conversations.items()
        for turn, pair in enumerate(turns)
    ]
    formatted_df = format_conversations(
        turns_to_messages(table(spark, rows, TURNS_SCHEMA))
    )
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns("formatted"),
        extract_loss_texts(F.col("formatted"), "loss_spans"),
    )
    loss_texts = {
        conv_id: [text for role, text in turns if role == "assistant"]
        for conv_id, turns in conversations.items()
    }
    assert_same_rows(
        parsed_df,
        [
            (conv_id, turns, loss_texts[conv_id])
            for conv_id, turns in conversations.items()
        ],
    )


def test_digests_handle_null_tied_and_duplicate_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 4, "user", "b"),
        *[(1, 4, "user", "a")] * 2,
        (1, -1, None, None),
    ]
    rows += [
        (None, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    sorted_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    edge_case_turns = [("assistant", text or "") for text in EDGE_CASE_TEXTS]
    result_df = queries.conversation_digests(table(spark, rows, TURNS_SCHEMA)).drop(
        "formatted_chars"
    )
    assert_same_rows(
        result_df,
        [
            (1, *compute_digests(sorted_turns)),
            (None, *compute_digests(edge_case_turns)),
        ],
    )


def test_empty_input_returns_no_digests(spark):
    assert queries.conversation_digests(table(spark, [], TURNS_SCHEMA)).collect() == []
