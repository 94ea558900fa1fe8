"""Tests for keyword matching and mention extraction."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from techtide.operators.matching import MAX_UNROLLED_KEYWORDS, group_by_fragment
from techtide.operators.mentions import find_mentions, searched_events
from techtide.operators.watch_terms import match_watch_terms
from techtide.plans.mentions import keyword_mentions
from techtide.settings import DEFAULT_KEYWORDS
from techtide.sources.tables import read_keywords, read_table
from tests.builders import event, make_dataframe, write_tables
from tests.comparison import rows

CASES = [
    ("ChatGPT", "o/x", ["chatgpt", "gpt"]),
    ("Ollama", "o/x", ["llama", "ollama"]),
    ("storage", "o/x", ["rag"]),
    ("OpenAI agent", "o/x", ["openai", "ai agent"]),
    ("LLM llm", "o/llm", ["llm"]),
    ("machine_learning", "o/x", ["machine learning"]),
    ("machine/learning", "o/x", ["machine learning"]),
    ("machine🚀learning", "o/x", ["machine learning"]),
    ("", "machine/learning", []),
    ("machine-learning", "o/x", []),
    ("vector, database", "o/x", []),
    ("deep\nlearning", "o/x", []),
    ("fine-tuned", "o/x", ["fine-tune"]),
    ("fine-tuning", "o/x", []),
    ("my machine", "learning/x", ["machine learning"]),
    ("AİAGENT", "o/x", ["ai agent"]),
    ("", "o/llm", ["llm"]),
    ("gpt", "", ["gpt"]),
]
UNUSED_KEYWORDS = tuple(f"unused{i}" for i in range(MAX_UNROLLED_KEYWORDS))


def match_keywords(spark, pairs, keywords) -> list[list[str]]:
    events = [event(f"{n:04}", text, repo=repo) for n, (text, repo) in enumerate(pairs)]
    matches_df = searched_events(make_dataframe(spark, events), keywords).select(
        "event_id", "keywords"
    )
    return [matches for _, matches in rows(matches_df)]


@pytest.mark.parametrize("unused", [0, 30, MAX_UNROLLED_KEYWORDS])
def test_known_cases(spark, unused):
    actual = match_keywords(
        spark, [case[:2] for case in CASES], UNUSED_KEYWORDS[:unused] + DEFAULT_KEYWORDS
    )
    assert actual == [keywords for _, _, keywords in CASES]


def test_known_cases_with_automaton(spark):
    events = make_dataframe(
        spark, [event(str(n), case[0], repo=case[1]) for n, case in enumerate(CASES)]
    )
    terms = make_dataframe(
        spark, [{"keyword": keyword} for keyword in DEFAULT_KEYWORDS], "keyword STRING"
    )
    expected = [
        (str(n), keyword) for n, case in enumerate(CASES) for keyword in case[2]
    ]
    assert rows(
        match_watch_terms(events, terms).select("event_id", "keyword")
    ) == sorted(expected)


def test_invalid_events_produce_no_mentions(spark):
    events = [
        event(text=None, repo="o/llm"),
        event(None),
        event(repo=None),
        event(created_at="x"),
    ]
    assert find_mentions(make_dataframe(spark, events), DEFAULT_KEYWORDS).isEmpty()


_TEXTS = st.text("abAB1 -/_.\n'\\İé😀", max_size=8)


@settings(max_examples=10, deadline=None, database=None)
@given(
    pairs=st.lists(st.tuples(_TEXTS, _TEXTS), min_size=40, max_size=40),
    keywords=st.lists(st.text("abi1 -/.'", max_size=3), max_size=12, unique=True),
)
def test_matcher_agrees_with_python_reference(spark, pairs, keywords):
    def reference_matches(text: str, repo_name: str) -> list[str]:
        text = re.sub(r"[^a-z0-9\s-]", " ", text.lower(), flags=re.ASCII)
        repo_name = re.sub(r"[^a-z0-9\s/-]", " ", repo_name.lower(), flags=re.ASCII)
        return [keyword for keyword in keywords if keyword in f"{text} {repo_name}"]

    assert match_keywords(spark, pairs, keywords) == [
        reference_matches(*pair) for pair in pairs
    ]


@settings(database=None)
@given(words=st.lists(st.text("abc", max_size=6), unique=True))
def test_each_word_belongs_to_one_group_and_contains_its_fragment(words):
    groups = group_by_fragment(words)
    assert sorted(word for members in groups.values() for word in members) == sorted(
        words
    )
    assert all(
        fragment in word for fragment, members in groups.items() for word in members
    )


def test_grouping_selects_longest_fragment_with_max_coverage():
    assert group_by_fragment(["chatgpt", "gpt", "rlhf", "llm", "llama", "ollama"]) == {
        "ll": ["llm", "llama", "ollama"],
        "gpt": ["chatgpt", "gpt"],
        "rlhf": ["rlhf"],
    }


def test_matcher_distinguishes_all_keywords_at_unroll_limit(spark):
    keywords = [f"w{i}x" for i in range(MAX_UNROLLED_KEYWORDS)]
    actual = match_keywords(spark, [(keyword, "") for keyword in keywords], keywords)
    assert actual == [[keyword] for keyword in keywords]


def test_default_keywords_match_vocabulary_table(spark, small_dir):
    assert read_keywords(spark, small_dir) == DEFAULT_KEYWORDS


def test_supports_vocabulary_with_thousands_of_keywords(spark, tmp_path):
    vocabulary = [{"keyword": f"k{n}x", "list_position": n} for n in range(5000)]
    events = [event(text="K4999x, k2001x and k7x")]
    data_dir = write_tables(tmp_path, vocabulary=vocabulary, event_records=events)
    mentions_df = keyword_mentions(spark, data_dir)
    assert rows(mentions_df.select("matched_keyword")) == [
        ("k2001x",),
        ("k4999x",),
        ("k7x",),
    ]
