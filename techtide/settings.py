"""Constants and defaults shared across jobs."""

from datetime import timedelta

# Feed event types that can contain a technology mention. A WatchEvent is a GitHub star.
PUSH = "PushEvent"
CREATE = "CreateEvent"
PULL_REQUEST = "PullRequestEvent"
STAR = "WatchEvent"
EVENT_TYPES = (PUSH, CREATE, PULL_REQUEST, STAR)

# AI technologies to track when a job has no custom vocabulary.
DEFAULT_KEYWORDS = (
    "chatgpt",
    "llm",
    "langchain",
    "rag",
    "gemini",
    "claude",
    "openai",
    "ai agent",
    "vector database",
    "gpt",
    "llama",
    "mistral",
    "huggingface",
    "transformer",
    "embedding",
    "fine-tune",
    "fine tuning",
    "prompt engineering",
    "anthropic",
    "stable diffusion",
    "pinecone",
    "chroma",
    "weaviate",
    "ollama",
    "autogen",
    "crewai",
    "rlhf",
    "diffusion model",
    "machine learning",
    "deep learning",
    "neural network",
    "generative ai",
    "copilot",
)

# Keys that dashboards use to look up the four serving metrics.
KEYWORD_METRIC = "top_ai_keywords"
REPOSITORY_METRIC = "top_ai_repos"
TOTAL_METRIC = "total_ai_events_detected"
TIMELINE_METRIC = "ai_activity_timeline"
RANKINGS = (KEYWORD_METRIC, REPOSITORY_METRIC)

TOPIC = "github_events"
REPOSITORY_URL = "https://github.com/"
BOT_SUFFIX = "[bot]"
NO_VALUE = "-"

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

WINDOW = MINUTE
LATENESS = 2 * MINUTE
TRIGGER = 30 * SECOND
DEDUP_TTL = HOUR

RANKING_SIZE = 10
TIMELINE_SIZE = 1000
