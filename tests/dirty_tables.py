"""Generate a small test dataset that consists mostly of edge cases.

All data is synthetic, including the malformed JSON and invalid bytes. Values are sampled from small
sets so that ties, duplicates and timestamps exactly on window boundaries are common.
"""

import json
from datetime import timedelta, timezone
from random import Random

from techtide.settings import (
    EVENT_TYPES,
    KEYWORD_METRIC,
    REPOSITORY_METRIC,
    TOTAL_METRIC,
)
from tests.builders import aware_timestamp, make_message, make_page

TEXTS = [
    None,
    "",
    "Fix storage quota",
    "ChatGPT and Ollama",
    "OpenAI agent",
    "machine_learning, deep-learning",
    "vector, database cleanup",
    "deep\nlearning\x0bnotes",
    "neural/network",
    "notes about my machine",
    "GEMİNİ or GEMINI \N{KELVIN SIGN}",
    "generative🚀ai",
    "LLM llm rag",
    'said "fine-tuned", not fine-tuning \\ \x00',
    "filler " * 3000 + "claude",
]
REPOS = [
    None,
    "",
    "o/x",
    "o/x",
    "O/X",
    "o/llm",
    "learning/x",
    "no-slash",
    " padded/name ",
    'comma,"quote"/gpt',
    "line\r\nbreak\r/x",
    "\\N",
    "日本/\N{FULLWIDTH TILDE}",
    "日本/😀",
]
ACTORS = [None, "", "ada", "Ada", "bo", "cy", "di", "o/x", "tidy[bot]", "loud[BOT]"]
TYPES = [
    *EVENT_TYPES,
    *EVENT_TYPES,
    "PushEvent",
    "WatchEvent",
    "pushevent",
    "*",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2026-02-30T10:15:00Z",
    "2026-03-02T24:30:00Z",
    "10:15:00Z",
]
TERMS = [
    None,
    " ",
    "LLM",
    " llm ",
    "a",
    "ag",
    "e l",
    "o/x",
    "chat.gpt",
    "learning\x0bn",
    "absent",
]
DAYS = [0, 1, 6, 6, 7, 7, 21]
MINUTES = [0, 0.5, 1, 3, 10, 10.001, 40, 600, 1439.99]


class _DirtyDataGenerator(Random):
    def minutes(self) -> float:
        return self.choice(DAYS) * 1440 + self.choice(MINUTES)

    def time_text(self, minutes: float) -> str | None:
        timestamp = aware_timestamp(minutes)
        naive_timestamp = timestamp.replace(tzinfo=None)
        valid_timestamps = [
            timestamp.isoformat(),
            f"{naive_timestamp.isoformat()}Z",
            naive_timestamp.isoformat(" "),
            f" {naive_timestamp.isoformat()}Z ",
            timestamp.astimezone(timezone(timedelta(hours=5, minutes=30))).isoformat(),
            timestamp.astimezone(timezone(timedelta(hours=-8))).isoformat(),
            timestamp.date().isoformat(),
        ]
        return self.choice(
            valid_timestamps if self.random() < 0.92 else INVALID_TIMESTAMPS
        )

    def event_id(self) -> str | None:
        return (
            str(self.randrange(150))
            if self.random() < 0.9
            else self.choice([None, "", " 1"])
        )

    def event(self) -> dict:
        minutes = self.minutes()
        return {
            "event_id": self.event_id(),
            "event_type": self.choice(TYPES),
            "repo_name": self.choice(REPOS),
            "actor_login": self.choice(ACTORS),
            "created_at": self.time_text(minutes),
            "collected_at": self.time_text(
                minutes + self.choice([0, 0, -0.1, 0.5, 3, 2000])
            ),
            "text_content": self.choice(TEXTS),
        }

    def feed_event(self) -> dict:
        flat_event = self.event()
        commits = [
            self.often({"message": self.choice(TEXTS)})
            for _ in range(self.randrange(4))
        ]
        payload = {
            "commits": self.often(commits),
            "description": self.choice(TEXTS),
            "pull_request": self.often(
                {"title": self.choice(TEXTS), "body": self.choice(TEXTS)}
            ),
        }
        return {
            "id": flat_event["event_id"],
            "type": flat_event["event_type"],
            "actor": self.often({"login": flat_event["actor_login"]}),
            "repo": self.often({"name": flat_event["repo_name"]}),
            "created_at": flat_event["created_at"],
            "payload": self.often(payload),
        }

    def snapshot(self) -> dict:
        counts = [
            {"llm": 2, "LLM": 1},
            {"rag": 5},
            {},
            {"llm": "2"},
            {"rag": 1, "x": None},
            [],
        ]
        return {
            "timestamp": self.time_text(self.minutes()),
            "batch_id": self.choice([1, 2, "3", 4.5, None]),
            "ai_event_count": self.choice([0, 4, 9, "7", "many", "", 2.5, True, None]),
            "top_keywords_in_batch": self.often(self.choice(counts)),
        }

    def often(self, value):
        return value if self.random() < 0.85 else None

    def loosely(self, record: dict) -> dict:
        """Simulate schema drift by randomly dropping fields and adding an unexpected one."""
        return {key: value for key, value in record.items() if self.random() < 0.97} | {
            "x": [1]
        }

    def json_text(self, value) -> str:
        """Serialize the value as JSON, occasionally corrupting the output."""
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 2])
        )
        corrupted = [
            text[:-1],
            text[: len(text) // 2],
            f"{text} tail",
            f"[{text}]",
            "",
            "7",
            "{}",
        ]
        return text if self.random() < 0.85 else self.choice(corrupted)


def _generate_messages(rng: _DirtyDataGenerator) -> list[dict]:
    messages = []
    for offset in rng.sample(range(200_000), 200) + list(range(262_000, 262_200)):
        value = rng.json_text(rng.loosely(rng.event())).encode()
        if rng.random() < 0.05:
            value = rng.choice(
                [None, b"\xff\xfe", b'{"event_id": "\xff"}', b'{"event_id": 12}']
            )
        key = {"msg_key": rng.choice([None, b"a", b"A", b"\xff"])}
        messages.append(
            make_message(offset, value, rng.choice([0, 0, 0, 5]), rng.minutes()) | key
        )
    return messages


def _generate_pages(rng: _DirtyDataGenerator) -> list[dict]:
    pages = []
    for page_id in range(60):
        events = [rng.loosely(rng.feed_event()) for _ in range(rng.randrange(12))]
        body = rng.json_text(events + rng.choice([[], [], [None], [3, "x"]]))
        status = rng.choice([200, 200, 200, 200, 200, 399, 400, None])
        rate_limit = {"rate_remaining": rng.often(rng.randrange(60))}
        pages.append(
            make_page(page_id, rng.often(body), status, rng.minutes()) | rate_limit
        )
    return pages


def _generate_replay_files(rng: _DirtyDataGenerator) -> list[dict]:
    contents = [None, json.dumps(rng.event() | {"text_content": "llm"})]
    for _ in range(12):
        text = rng.json_text(
            [rng.loosely(rng.event()) for _ in range(9)] + [rng.often({})]
        )
        contents.append(
            rng.choice(["", "\N{BYTE ORDER MARK}"]) + text.replace("\n", "\r\n")
        )
    return [
        {"file_id": file_id, "file_name": "same.json", "content": content}
        for file_id, content in enumerate(contents + contents[-1:])
    ]


def generate_dirty_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate edge-case records, keyed by table name."""
    rng = _DirtyDataGenerator(seed)
    events = [rng.event() for _ in range(500)]
    members = [
        (KEYWORD_METRIC, "llm"),
        (KEYWORD_METRIC, "rlhf"),
        (TOTAL_METRIC, ""),
        ("other", ""),
    ]
    members += [
        (REPOSITORY_METRIC, name) for name in dict.fromkeys(REPOS[1:] + ["gone/x"])
    ]
    return {
        "event_records": events + events[:40] + [{}],
        "raw_events": [
            {"receipt_id": -index, "polled_at": aware_timestamp(rng.minutes())}
            | rng.feed_event()
            for index in range(300)
        ],
        "feed_pages": _generate_pages(rng),
        "topic_messages": _generate_messages(rng),
        "replay_files": _generate_replay_files(rng),
        "timeline_entries": [
            {
                "entry_id": entry_id,
                "entry_json": rng.json_text(rng.loosely(rng.snapshot())),
            }
            for entry_id in rng.sample(range(5000), 1100)
        ],
        "stored_scores": [
            {"metric": metric, "member_name": name, "score": rng.randrange(3)}
            for metric, name in members
        ],
        "reviewed_events": [
            {"review_id": review_id, "reviewed_at": aware_timestamp(rng.minutes())}
            | {"is_ai": rng.choice([True, False, None])}
            | record
            for review_id, record in enumerate(events[:100] * 2)
        ],
        "watch_terms": [
            {
                "term_id": term_id,
                "list_name": rng.choice([None, "", "desk"]),
                "term": term,
            }
            for term_id, term in enumerate(TERMS * 2)
        ],
        "documents": [
            {"doc_id": doc_id, "text": text, "source": rng.choice([None, "", "web"])}
            for doc_id, text in enumerate(TEXTS * 2)
        ],
    }
