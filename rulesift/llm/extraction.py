"""Extract the main text of web pages by diffing each against its nearest same-host neighbour.

Pages with similar paths share a template but not an article. All pages are therefore sorted by host
and path, each is aligned line by line with its nearest neighbour, and the shared lines are removed.

Consecutive duplicates and near-duplicates form a *run*. A run counts as one page regardless of its
length, so its members are compared with pages outside it.

The sorted pages are partitioned into ranges of roughly equal size, regardless of host boundaries,
and each range also receives the first and last pages of nearby runs. Each task streams through its
range, so HTML is shuffled once, hosts and runs can be any size, and the result does not depend on
the range bounds.
"""

from __future__ import annotations

import math
import pickle
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, batched, chain, groupby, pairwise
from operator import itemgetter
from os.path import commonprefix
from tempfile import TemporaryFile
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rulesift.functions.text import quoted
from rulesift.llm.alignment import aligned_positions
from rulesift.llm.corpus import id_column, slice_batch, make_text_udf, text_column
from rulesift.llm.html_lines import Line, Zone, extract_visible_lines
from rulesift.operators.skew import lookup_join, add_row_numbers, get_shuffle_partitions
from rulesift.shipping import ship_package
from rulesift.sources.scratch import materialize_as_parquet
from rulesift.sources.tables import create_local_table

# Number of runs to search on each side for a diff partner, since a host may have many templates.
NEIGHBOUR_WINDOW = 128

# Minimum range size as a multiple of ``reach``. Bounds the fraction of pages that are replicated.
_REACHES_PER_RANGE = 16

# Number of lines at each end of a page (its ``frame``) used to identify its template.
_HEADER_FOOTER_LINES = 4

# Maximum fraction of text that may differ between near-duplicates. A single line may be up to half.
_DUPLICATE_DIFF_THRESHOLD = 0.2

# Text that a page shares with this many non-duplicate pages is treated as template.
_TEMPLATE_SUPPORT = 6

# A diff of at most this many characters is treated as a timestamp or similar, not an article.
_STAMP_CHARS = 80

_PAGES_PER_BATCH = 256

_URL = r"^(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^/?#]*)([^?#]*)"
_TEXT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        "partner_id": pa.int64(),
        "n_shared_lines": pa.int64(),
        "n_marked_lines": pa.int64(),
    }
)
_RUN_BOUNDARY_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "number": pa.int64(),
        "before": pa.int64(),
        "after": pa.int64(),
    }
)

# Maps the hash of each distinct line of a page to the line's length.
type _Outline = Mapping[int, int]


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    path: str
    range: int
    home: int
    mark: int
    opens_run: bool | None
    closes_run: bool | None
    lines: list[Line]
    frame: frozenset[str]
    outline: _Outline


class _DuplicateRun:
    """Buffer of consecutive duplicates, held until later pages are read. Spills to disk if large."""

    def __init__(self, page: _Page) -> None:
        self.first = self.last = page
        self._pages = [page]
        self._file = None
        self._n_spills = 0

    def add(self, page: _Page) -> None:
        self.last = page
        self._pages.append(page)
        if len(self._pages) >= _PAGES_PER_BATCH:
            self._file = self._file or TemporaryFile()
            pickle.dump(self._pages, self._file)
            self._pages, self._n_spills = [], self._n_spills + 1

    def drain(self) -> Iterator[_Page]:
        if self._file:
            with self._file as file:
                file.seek(0)
                for _ in range(self._n_spills):
                    yield from pickle.load(file)
        yield from self._pages
        self._pages = []


class _PageDiff(NamedTuple):
    partner_id: int | None
    shared: set[int]
    chars_left: int


def _diff_pages(page: _Page, partner: _Page) -> _PageDiff:
    texts = [line.text for line in page.lines]
    shared = set(aligned_positions(texts, [line.text for line in partner.lines]))
    chars_left = sum(
        len(text) for index, text in enumerate(texts) if index not in shared
    )
    return _PageDiff(partner.page_id, shared, chars_left)


def _build_outline(lines: Iterable[Line]) -> _Outline:
    return {crc32(line.text.encode()) - (1 << 31): len(line.text) for line in lines}


def _are_duplicates(left: _Outline, right: _Outline) -> bool:
    for outline, other in ((left, right), (right, left)):
        diff_lengths = [
            outline[line_hash] for line_hash in outline.keys() - other.keys()
        ]
        if sum(diff_lengths) > (
            0.5 if len(diff_lengths) == 1 else _DUPLICATE_DIFF_THRESHOLD
        ) * sum(outline.values()):
            return False
    return True


def _diff_neighbours(
    page: _Page, neighbours: Iterable[_Page]
) -> tuple[list[_PageDiff], int]:
    """Diff ``page`` against its neighbours, nearest path first, until the article is identified.

    Returns the diffs and the number of non-duplicates compared. Only those can end the search.
    """
    n_chars = sum(len(line.text) for line in page.lines)
    diffs, n_non_duplicates = [], 0
    for partner in sorted(
        neighbours, key=lambda n: -len(commonprefix([n.path, page.path]))
    ):
        diffs.append(_diff_pages(page, partner))
        if not _are_duplicates(page.outline, partner.outline) and diffs[-1].chars_left:
            n_non_duplicates += 1
            if (
                2 * diffs[-1].chars_left >= n_chars
                or n_non_duplicates == _TEMPLATE_SUPPORT
            ):
                break
    return diffs, n_non_duplicates


def _select_template_diff(
    page: _Page, duplicates: Sequence[_Page], neighbours: Sequence[_Page]
) -> _PageDiff:
    """Diff ``page`` against the nearest non-duplicate, preferring one with the same template.

    Diffing against a duplicate would remove the article too. A duplicate is detected when its diff
    leaves no text, or under half of what another diff leaves. ``duplicates`` from the page's run
    are tried along with ``neighbours``, because short articles in a large template also form a run.
    """
    same_template = [
        n
        for n in (*duplicates, *neighbours)
        if 2 * len(n.frame & page.frame) >= len(page.frame)
    ]
    for candidates in (same_template, neighbours):
        diffs, n_non_duplicates = _diff_neighbours(page, candidates)
        max_chars_left = max((diff.chars_left for diff in diffs), default=0)
        if n_non_duplicates or max_chars_left > _STAMP_CHARS:
            return next(diff for diff in diffs if 2 * diff.chars_left >= max_chars_left)
    return _PageDiff(None, set(), sum(len(line.text) for line in page.lines))


def _extract_article(
    page: _Page,
    duplicates: Sequence[_Page],
    neighbours: Sequence[_Page],
    use_markup: bool,
) -> tuple:
    partner_id, shared, _ = _select_template_diff(page, duplicates, neighbours)
    content_zone = max(
        (line.zone for line in page.lines if line.zone < Zone.FURNITURE),
        default=Zone.PLAIN,
    )
    keep_shared_prose = use_markup and content_zone != Zone.PLAIN
    remaining = [
        line
        for index, line in enumerate(page.lines)
        if index not in shared
        or (keep_shared_prose and line.zone == content_zone and line.is_prose)
    ]
    article_lines = [
        line.text for line in remaining if line.zone == content_zone or not use_markup
    ]
    text = "\n".join(article_lines)
    n_shared = len(page.lines) - len(remaining)
    n_marked = len(remaining) - len(article_lines)
    return page.page_id, page.url, text, len(text), partner_id, n_shared, n_marked


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[_Page]:
    for batch in batches:
        for chunk in slice_batch(batch["html"]):
            for row in batch[chunk].to_pylist():
                lines = extract_visible_lines(row.pop("html"))
                header_footer = frozenset(
                    line.text
                    for line in lines[:_HEADER_FOOTER_LINES]
                    + lines[-_HEADER_FOOTER_LINES:]
                )
                yield _Page(
                    **row,
                    lines=lines,
                    frame=header_footer,
                    outline=_build_outline(lines),
                )


def _in_same_run(before: _Page, after: _Page) -> bool:
    """Return whether two consecutive pages belong to the same run.

    Only the endpoints of runs in other ranges are available, so their precomputed flags are used.
    """
    if before.mark == after.mark:
        return True
    if before.home < before.range:
        return not before.closes_run
    if after.home > after.range:
        return not after.opens_run
    return _are_duplicates(before.outline, after.outline)


def _group_duplicate_runs(pages: Iterator[_Page]) -> Iterator[_DuplicateRun]:
    run = _DuplicateRun(next(pages))
    for page in pages:
        if _in_same_run(run.last, page):
            run.add(page)
        else:
            yield run
            run = _DuplicateRun(page)
    yield run


def _with_duplicates(run: _DuplicateRun) -> Iterator[tuple[_Page, list[_Page]]]:
    """Yield each page of ``run`` with its adjacent duplicates and the run's first and last pages.

    Overlap pages replicated from other ranges are used only for comparison.
    """
    for (before, page), (_, after) in pairwise(
        pairwise(chain([None], run.drain(), [None]))
    ):
        if page.range == page.home:
            duplicates = filter(None, (before, after, run.first, run.last))
            yield page, list(
                {n.mark: n for n in duplicates if n.mark != page.mark}.values()
            )


def _with_neighbours(
    pages: Iterable[_Page], reach: int
) -> Iterator[tuple[_Page, list[_Page], list[_Page]]]:
    """Yield ``(page, duplicates, neighbours)`` for each page.

    Neighbours are the closest page of each surrounding run on the same host, nearest run first.
    """
    for (_, host), host_pages in groupby(pages, lambda page: (page.range, page.host)):
        if not host:
            yield from ((page, [], []) for page in host_pages)
            continue
        window: deque[_DuplicateRun | None] = deque([None] * (2 * reach), 2 * reach + 1)
        for next_run in chain(_group_duplicate_runs(host_pages), [None] * reach):
            window.append(next_run)
            if run := window[reach]:
                runs = list(window)
                preceding = [r and r.last for r in reversed(runs[:reach])]
                following = [r and r.first for r in runs[reach + 1 :]]
                neighbours = list(
                    filter(
                        None,
                        chain.from_iterable(zip(preceding, following, strict=True)),
                    )
                )
                yield from (
                    (page, duplicates, neighbours)
                    for page, duplicates in _with_duplicates(run)
                )


def _compute_range_bounds(
    pages: DataFrame, max_ranges: int, reach: int
) -> dict[bytes, str]:
    """Map each key that starts a new range to its host, in key order. Only keys are ranked."""
    ranked = add_row_numbers(
        pages.select(F.lit(0).alias("all"), "key", "host"), "all", ["key"], "rank"
    )
    n_pages = ranked.count()
    range_size = max(math.ceil(n_pages / max_ranges), _REACHES_PER_RANGE * reach)
    starts = ranked.where(
        (F.col("rank") % range_size == 0) & (F.col("rank") < n_pages - reach)
    )
    return dict(
        sorted(
            (bytes(key), host) for key, host in starts.select("key", "host").collect()
        )
    )


def _overlapping_ranges(value: str, ends: Sequence, starts: Sequence) -> Column:
    """Return the ids of the ranges that contain ``value``.

    ``ends`` omits the last range's upper bound, and ``starts`` omits the first range's lower bound.
    """

    def find_ranges(column: pa.Array) -> pa.Array:
        spans = (
            (bisect_left(ends, v), bisect_right(starts, v)) for v in column.to_pylist()
        )
        return pa.array(
            [[*range(first, last + 1)] for first, last in spans], pa.list_(pa.int32())
        )

    return F.arrow_udf(find_ranges, "array<int>")(value)


def _find_run_boundaries(pages: DataFrame, n_partitions: int, reach: int) -> DataFrame:
    """Return ``range, number, before, after`` with the page hashes around each run boundary.

    Each range numbers its boundaries from 0 and emits those within ``reach`` of other ranges. The
    pair of pages spanning a range bound has a null number. Outlines are shuffled instead of HTML.
    """

    def pack_outlines(texts: pa.Array) -> pa.Array:
        outlines = [
            _build_outline(extract_visible_lines(html)) for html in texts.to_pylist()
        ]
        return pa.array([[*o, *o.values()] for o in outlines], pa.list_(pa.int32()))

    def unpack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_BATCH):
                for row in batch.slice(start, _PAGES_PER_BATCH).to_pylist():
                    packed = row["outline"]
                    half = len(row["outline"]) // 2
                    yield row | {
                        "outline": dict(zip(packed[:half], packed[half:], strict=True))
                    }

    def find_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id, rows in groupby(unpack_rows(batches), itemgetter("range")):
            selected, tail, index = [], deque(maxlen=reach), 0
            for before, after in pairwise(rows):
                if before["home"] != range_id:
                    continue
                page_hashes = before["mark"], after["mark"]
                if after["home"] != range_id:
                    selected.append((range_id, None, *page_hashes))
                same_host = before["host"] == after["host"]
                if not (
                    same_host and _are_duplicates(before["outline"], after["outline"])
                ):
                    (selected if index < reach else tail).append(
                        (range_id, index, *page_hashes)
                    )
                    index += 1
            if boundaries := [*selected, *tail]:
                yield pa.record_batch(
                    list(zip(*boundaries, strict=True)), schema=_RUN_BOUNDARY_SCHEMA
                )

    spark = pages.sparkSession
    outline = make_text_udf(spark, pack_outlines, "array<int>")("html").alias("outline")
    page_outlines = pages.select("ranges", "home", "key", "mark", "host", outline)
    sorted_outlines = (
        page_outlines.withColumn("range", F.explode("ranges"))
        .drop("ranges")
        .repartitionById(n_partitions, "range")
        .sortWithinPartitions("range", "key", "mark")
        .drop("key")
    )
    return materialize_as_parquet(
        sorted_outlines.mapInArrow(
            find_boundaries, from_arrow_schema(_RUN_BOUNDARY_SCHEMA)
        ),
        "seams",
    )


def _get_overlap_pages(
    pages: DataFrame, range_bounds: Mapping[bytes, str], n_partitions: int, reach: int
) -> DataFrame:
    """Return the pages each ``range`` needs from others: those at its bounds, and run endpoints."""
    spark = pages.sparkSession
    split_hosts = create_local_table(
        spark, [(host,) for host in set(range_bounds.values()) if host], "host string"
    )
    split_host_pages = pages.join(F.broadcast(split_hosts), "host", "left_semi")
    # Add an empty sentinel page at each end so the first and last runs also have boundaries.
    sentinels = [
        ([0], 0, b"", 0, "", ""),
        ([len(range_bounds)], len(range_bounds), b"\xff", 0, "", ""),
    ]
    schema = (
        "ranges array<int>, home int, key binary, mark long, host string, html string"
    )
    padded = split_host_pages.unionByName(
        create_local_table(spark, sentinels, schema), allowMissingColumns=True
    )
    run_boundaries = _find_run_boundaries(padded, n_partitions, reach)

    boundary_counts = dict(
        run_boundaries.groupBy("range").agg(F.max("number") + 1).collect()
    )
    offsets = [
        *accumulate(
            boundary_counts.get(range_id) or 0 for range_id in range(len(range_bounds))
        )
    ]
    offsets_df = create_local_table(
        spark, enumerate([0, *offsets]), "range int, offset long"
    )
    nearby_ranges = _overlapping_ranges(
        "serial", [n + reach - 1 for n in offsets], [n - reach for n in offsets]
    )
    is_run_boundary = F.col("number").isNotNull()
    target_ranges = F.when(is_run_boundary, nearby_ranges).otherwise(
        F.array("range", F.col("range") + 1)
    )
    overlap_keys = (
        run_boundaries.join(F.broadcast(offsets_df), "range")
        .withColumn("serial", F.expr("offset + coalesce(number, 0)"))
        .withColumn("range", F.explode(target_ranges))
        .withColumn("mark", F.explode(F.array("before", "after")))
        .groupBy("range", "mark")
        .agg(
            F.bool_or(is_run_boundary & (F.col("mark") == F.col("after"))).alias(
                "opens_run"
            ),
            F.bool_or(is_run_boundary & (F.col("mark") == F.col("before"))).alias(
                "closes_run"
            ),
        )
    )
    overlap_pages = lookup_join(split_host_pages, overlap_keys, ["mark"]).where(
        "range != home"
    )
    return overlap_pages.dropDuplicates(["range", "mark"])


def extract_main_text(
    pages: DataFrame,
    use_markup: bool = True,
    reach: int = NEIGHBOUR_WINDOW,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Extract the main text of each page.

    Returns ``page_id, url, text, n_chars, partner_id, n_shared_lines, n_marked_lines`` per row.

    Each page is diffed against a partner: the nearest non-duplicate, regardless of how many
    duplicates lie between. A page with a similar header and footer is preferred if there is one
    within ``reach`` runs on either side. Candidates are ranked by longest common path prefix, then
    by distance in URL and id order, earlier page first. ``text`` is the remaining blocks joined by
    newlines.

    Near-duplicates differ in a single line of at most half their text, or otherwise in at most a
    fifth of it. Text shared with the six nearest non-duplicate pages is treated as template.

    Diffing alone makes two kinds of error, which ``use_markup`` corrects on pages with semantic
    markup. Prose inside ``<article>`` or ``<main>`` is kept even if the partner also contains it.
    Boilerplate that varies between pages, such as comments and ads, is dropped and counted in
    ``n_marked_lines``.

    A page has no partner if its URL is null or has no host, or if all its neighbours are
    duplicates. Null HTML produces empty text. Duplicate input rows are all returned.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(
        id_column(id_col).alias("page_id"),
        F.col(quoted(url_col)).cast("string").alias("url"),
        F.lower(F.regexp_extract(text_column(url_col), _URL, 1)).alias("host"),
        F.regexp_extract(text_column(url_col), _URL, 2).alias("path"),
        text_column(html_col).alias("html"),
    )
    padded_id = F.lpad(F.col("page_id").cast("string"), 20, "0")
    keyed = rows.withColumn(
        "key", F.concat_ws("\0", "host", "path", "url", padded_id).cast("binary")
    )

    n_partitions = get_shuffle_partitions(pages.sparkSession)
    range_bounds = _compute_range_bounds(keyed, n_partitions, reach)
    pages_with_ranges = (
        keyed.withColumn(
            "ranges", _overlapping_ranges("key", list(range_bounds), list(range_bounds))
        )
        .withColumn("home", F.array_max("ranges"))
        .withColumn("mark", F.xxhash64("key", "html"))
    )
    null_run_flags = dict.fromkeys(
        ["opens_run", "closes_run"], F.lit(None).cast("boolean")
    )
    assigned = pages_with_ranges.withColumns({"range": F.col("home"), **null_run_flags})
    if any(range_bounds.values()):
        assigned = assigned.unionByName(
            _get_overlap_pages(pages_with_ranges, range_bounds, n_partitions, reach)
        )
    sorted_pages = (
        assigned.drop("ranges")
        .repartitionById(n_partitions, "range")
        .sortWithinPartitions("range", "key", "mark")
        .drop("key")
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        articles = (
            _extract_article(*context, use_markup)
            for context in _with_neighbours(_parse_pages(batches), reach)
        )
        for chunk in batched(articles, _PAGES_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=_TEXT_SCHEMA)

    return sorted_pages.mapInArrow(extract_partition, from_arrow_schema(_TEXT_SCHEMA))
