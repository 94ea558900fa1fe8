"""Extract the main text of web pages by diffing each against the page with the most similar URL.

Pages on the same host with similar paths share a template. Each page is paired with such a
reference page, their lines are aligned by longest common subsequence, and shared lines are removed.
Markup handles the two cases a diff gets wrong: boilerplate that varies between pages, such as ads
and comments, is also removed, and article prose is kept even if the reference page quotes it.

A near-duplicate cannot be the reference, because it also shares the article. Adjacent duplicates
form a run, represented by its first and last page, so the search skips a whole run in one step.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from enum import IntEnum
from functools import reduce
from itertools import chain, pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    explode,
    floor,
    length,
    lit,
    lower,
    regexp_extract,
    sequence,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from techtide.functions.columns import prevent_inlining, empty_if_null
from techtide.llm.batches import text_udf
from techtide.llm.common_subsequence import lcs_positions
from techtide.llm.documents import row_key, utf8
from techtide.llm.html_lines import Line, Role, read_lines
from techtide.llm.steps import checkpoint_step
from techtide.operators.ordering import with_global_row_number
from techtide.sources.scratch import temporary_folder

# Pages are paired in blocks of this many adjacent URLs, regardless of host size.
BLOCK_PAGES = 512
# The search starts with this many runs on either side and widens until it is resolved.
_INITIAL_SEARCH_RADIUS = 2
_RADIUS_GROWTH_FACTOR = 8
# Two pages are duplicates if neither has unique content. A page has unique content if it shares at
# most this fraction of its text, or of its prose,
_DUPLICATE_THRESHOLD = 0.9
# or if its new unmarked lines add up to a short sentence, regardless of template size.
_SENTENCE_CHARS = 40

_URL = r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#]*@)?([^/?#:]*)[^/?#]*([^#]*)"
_NUMBER = re.compile(rb"\d+")
_LINE_SIGNATURE_DTYPE = np.dtype(
    [("hash", "<u8"), ("weight", "<u4"), ("n_pairs", "<u4")]
)
_WORD_PAIR_DTYPE = np.dtype("<u4")


class _Page(NamedTuple):
    host: str
    path: str
    place: int
    lines: np.ndarray
    word_pairs: np.ndarray


class _UniqueContent(IntEnum):
    """How much of a page remains after removing lines another page has, verbatim or edited."""

    NONE = 0
    LITTLE = 1
    REAL = 2


class _Match(NamedTuple):
    place: int | None
    shared: list[int] | None


_UNRESOLVED = _Match(None, None)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract each page's article text, removing markup and boilerplate.

    ``pages`` must have ``page_id``, ``url`` and ``html``. Returns one row per input row:
    ``page_id``, ``url``, ``text`` (blocks joined by a single space), ``n_chars``, ``partner_id``
    (the id of the reference page) and ``shared_lines`` (the number of lines they have in common).

    Null or empty HTML produces empty text. A page with no host, or whose host has only duplicates
    of it, has no reference page and is extracted using markup alone. URL ties are broken by id,
    duplicate rows get the same result, and ids may be null. Other columns are ignored. Empty input
    produces empty output.
    """
    spark = pages.sparkSession
    key = row_key("page_id", "html").withField(
        "url_hash", xxhash64(empty_if_null("url"))
    )
    keyed = pages.select(key.alias("row"), "page_id", "url", utf8("html").alias("html"))
    signatures = keyed.select(
        lower(regexp_extract("url", _URL, 1)).alias("host"),
        regexp_extract("url", _URL, 2).alias("path"),
        "row",
        text_udf(spark, _page_signatures, "array<binary>")("html").alias("outline"),
    )
    with temporary_folder(spark, "outlines") as temp_dir:
        with_host = checkpoint_step(signatures.where("host != ''").distinct(), temp_dir)
        ranked = with_global_row_number(with_host, ["host", "path", "row"], temp_dir)
        matches = checkpoint_step(
            _find_template_lines(_with_duplicate_runs(ranked, temp_dir), temp_dir)
        )
    main_text_udf = text_udf(
        spark, lambda *columns: list(map(_main_text, *columns)), "string"
    )
    return (
        keyed.join(matches, "row", "left")
        .withColumn("text", prevent_inlining(main_text_udf("html", "shared")))
        .select(
            "page_id",
            "url",
            "text",
            length("text").cast("long").alias("n_chars"),
            "partner_id",
            coalesce(array_size("shared"), lit(0)).alias("shared_lines"),
        )
    )


def _parse_lines(html: bytes) -> list[Line]:
    return read_lines(html.decode("utf-8-sig", errors="replace"))


def _page_signatures(pages: list[bytes]) -> list[list[bytes]]:
    """Serialize each page's line hashes, line lengths (0 for boilerplate) and bigram hashes."""

    def line_signature(line: Line, word_pairs: list[int]) -> tuple[int, int, int]:
        weight = len(line.text) * (line.role != Role.FURNITURE)
        return xxh3_64_intdigest(line.text.encode()), weight, len(word_pairs)

    def encode_page(lines: list[Line]) -> list[bytes]:
        word_pairs = list(map(_hash_word_pairs, lines))
        return [
            np.fromiter(
                map(line_signature, lines, word_pairs), _LINE_SIGNATURE_DTYPE
            ).tobytes(),
            np.fromiter(chain.from_iterable(word_pairs), _WORD_PAIR_DTYPE).tobytes(),
        ]

    return [encode_page(_parse_lines(html)) for html in pages]


def _hash_word_pairs(line: Line) -> list[int]:
    """Hash the word bigrams of an unmarked line, to distinguish edited lines from new ones."""
    if line.role != Role.UNMARKED:
        return []
    # Normalize all numbers, because dates and counters change on every visit.
    words = _NUMBER.sub(b"0", line.text.encode()).split()
    return [xxh32_intdigest(b" ".join(pair)) for pair in pairwise([b"", *words, b""])]


def _decode_pages(table: pa.Table) -> list[_Page]:
    columns = (table[name].to_pylist() for name in ("host", "path", "place", "outline"))
    return [
        _Page(
            host,
            path,
            rank,
            np.frombuffer(lines, _LINE_SIGNATURE_DTYPE),
            np.frombuffer(pairs, _WORD_PAIR_DTYPE),
        )
        for host, path, rank, (lines, pairs) in zip(*columns)
    ]


def _with_duplicate_runs(ranked: DataFrame, temp_dir: str) -> DataFrame:
    """Add each page's ``block``, duplicate ``run`` and ``edge`` flag (first or last in its run)."""
    # A page on a block boundary is also replicated to the adjacent block.
    blocks = [floor((col("place") + shift) / BLOCK_PAGES) for shift in (0, -1, 1)]
    replicated = ranked.withColumn("block", explode(array_distinct(array(*blocks))))
    local_runs = checkpoint_step(
        replicated.withColumn("lent", col("block") != blocks[0])
        .groupBy("block")
        .applyInArrow(
            _mark_duplicate_runs, f"{replicated.schema.toDDL()}, run long, edge boolean"
        ),
        temp_dir,
    )
    runs_before = F.sum("runs").over(Window.orderBy("block")) - col("runs")
    run_counts = local_runs.groupBy("block").agg(F.max("run").alias("runs"))
    run_offsets = checkpoint_step(
        run_counts.select("block", runs_before.alias("shift")), temp_dir
    )
    global_run = col("run") + col("shift")
    return (
        local_runs.join(run_offsets, "block")
        .withColumn("run", global_run)
        .drop("shift")
    )


def _mark_duplicate_runs(block: pa.Table) -> pa.Table:
    """Number the runs starting in a block from 1; one continued from the previous block gets 0."""
    block = block.sort_by("place")
    boundaries = [
        a.host != b.host or not _are_duplicates(a, b)
        for a, b in pairwise(_decode_pages(block))
    ]
    is_run_start = np.array([True, *boundaries])
    is_run_end = np.array([*boundaries, True])
    in_block = ~block["lent"].to_numpy()
    return (
        block.filter(in_block)
        .drop_columns("lent")
        .append_column("run", pa.array(is_run_start[in_block].cumsum(), pa.int64()))
        .append_column(
            "edge", pa.array((is_run_start | is_run_end)[in_block], pa.bool_())
        )
    )


def _find_template_lines(pages: DataFrame, temp_dir: str) -> DataFrame:
    """Return the indices of the shared lines for each page that has a reference page."""
    row_type = pages.schema["row"].dataType.simpleString()
    schema = f"row {row_type}, partner_id long, shared array<int>"
    pending = pages
    radius = _INITIAL_SEARCH_RADIUS
    resolved = []
    while True:
        nearby_runs = explode(sequence(col("low") - radius, col("high") + radius))
        candidates = (
            pending.groupBy("block", "host")
            .agg(F.min("run").alias("low"), F.max("run").alias("high"))
            .select(col("block").alias("borrower"), "host", nearby_runs.alias("run"))
            # Spark estimates this side's size before the explode and would broadcast a row per run.
            .hint("merge")
            .join(pages.where("edge").drop("block"), ["host", "run"])
        )
        # Re-alias the columns, because cogroup needs distinct column references on each side.
        candidates = candidates.toDF(*candidates.columns)
        cogrouped = pending.groupBy("block").cogroup(candidates.groupBy("borrower"))
        matches = checkpoint_step(
            cogrouped.applyInArrow(_make_block_matcher(radius), schema), temp_dir
        )
        resolved.append(matches.where("shared is not null"))
        unresolved = matches.where("shared is null").select("row")
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, resolved)
        pending = checkpoint_step(pages.join(unresolved, "row", "semi"), temp_dir)
        radius *= _RADIUS_GROWTH_FACTOR


def _make_block_matcher(radius: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a matcher that searches within ``radius`` runs; ``shared`` is null if unresolved."""

    def match_block(pending: pa.Table, candidates: pa.Table) -> pa.Table:
        runs, ids = defaultdict(list), {}
        for other, entry in zip(
            _decode_pages(candidates), candidates.select(["run", "row"]).to_pylist()
        ):
            runs[other.host, entry["run"]].append(other)
            ids[other.place] = entry["row"]["page_id"]
        matches = {}
        for index, (page, run) in enumerate(
            zip(_decode_pages(pending), pending["run"].to_pylist())
        ):
            neighbors = [
                (other, abs(offset) == radius)
                for offset in range(-radius, radius + 1)
                if offset
                for other in runs.get((page.host, run + offset), ())
            ]
            if match := _find_nearest_match(page, neighbors):
                matches[index] = match
        return pa.table(
            {
                "row": pending["row"].take(pa.array(matches.keys(), pa.int64())),
                "partner_id": pa.array(
                    [ids.get(rank) for rank, _ in matches.values()], pa.int64()
                ),
                "shared": pa.array(
                    [shared for _, shared in matches.values()], pa.list_(pa.int32())
                ),
            }
        )

    return match_block


def _find_nearest_match(
    page: _Page, neighbors: list[tuple[_Page, bool]]
) -> _Match | None:
    """Find the non-duplicate with the longest common path prefix, or None if the host has none.

    Each entry in ``neighbors`` has a flag for whether it is at the limit of the search radius. The
    next nearest page may lie beyond that limit, so skipping such an entry returns ``_UNRESOLVED``.

    A superset of this page may be a later version with comments added, so it is also skipped. The
    page is treated as a template without an article only if two different pages both contain it.
    """

    def distance(entry: tuple[_Page, bool]) -> tuple[int, int, int]:
        path, rank = entry[0].path, entry[0].place
        return -len(commonprefix([page.path, path])), abs(rank - page.place), rank

    superset = None
    for other, is_outermost in sorted(neighbors, key=distance):
        shared = _shared_line_positions(page, other)
        unique_content = _classify_unique_content(page, other, shared)
        if unique_content == _UniqueContent.REAL or _has_unique_content(other, page):
            if unique_content != _UniqueContent.NONE or not page.lines["weight"].any():
                return _Match(other.place, shared)
            if (
                superset
                and _has_unique_content(superset, other)
                and _has_unique_content(other, superset)
            ):
                return _Match(superset.place, _shared_line_positions(page, superset))
            superset = superset or other
        if is_outermost:
            return _UNRESOLVED
    return None


def _shared_line_positions(page: _Page, other: _Page) -> list[int]:
    return lcs_positions(page.lines["hash"].tolist(), other.lines["hash"].tolist())


def _classify_unique_content(
    page: _Page, other: _Page, shared: list[int]
) -> _UniqueContent:
    weights = page.lines["weight"]
    n_pairs = page.lines["n_pairs"]
    for lengths in (weights, weights * (n_pairs == 0)):
        if (
            lengths.any()
            and lengths[shared].sum() <= _DUPLICATE_THRESHOLD * lengths.sum()
        ):
            return _UniqueContent.REAL
    # A line counts as new rather than edited if most of its bigrams are not in the other page.
    pair_to_line = np.repeat(np.arange(len(weights)), n_pairs)
    unmatched = pair_to_line[~np.isin(page.word_pairs, other.word_pairs)]
    new_chars = weights[
        2 * np.bincount(unmatched, minlength=len(weights)) > n_pairs
    ].sum()
    if new_chars >= _SENTENCE_CHARS:
        return _UniqueContent.REAL
    return _UniqueContent.LITTLE if new_chars else _UniqueContent.NONE


def _has_unique_content(page: _Page, other: _Page) -> bool:
    return (
        _classify_unique_content(page, other, _shared_line_positions(page, other))
        == _UniqueContent.REAL
    )


def _are_duplicates(page: _Page, other: _Page) -> bool:
    return not (_has_unique_content(page, other) or _has_unique_content(other, page))


def _main_text(html: bytes, shared: list[int] | None) -> str:
    template_lines = set(shared or ())
    return " ".join(
        line.text
        for index, line in enumerate(_parse_lines(html))
        if line.role == Role.PROSE
        or (line.role == Role.UNMARKED and index not in template_lines)
    )
