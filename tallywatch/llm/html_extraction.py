"""Main-text extraction using per-host suffix arrays.

The token streams of a host's pages are concatenated, and a suffix array over them finds every
long substring that occurs on distinct pages. Blocks covered by such repeats are removed as template
text; unique content is kept. A markup check then removes non-repeating boilerplate (``FURNITURE``
blocks), such as reader comments or the menu of a host's only page.

A large host is split into shards of bounded size, each with its own suffix array. Counts are
aggregated per host before thresholds are applied, so the result does not depend on the sharding.
A shard reports prose only if it is locally frequent; candidates that may be frequent across the
host are then recounted in all shards.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallywatch.llm.arrays import (
    combine_hashes,
    to_list_array,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sorted_distinct,
    split_words,
    hash_texts,
)
from tallywatch.llm.html_blocks import FURNITURE, PROSE, extract_blocks
from tallywatch.llm.rows import sanitize_text
from tallywatch.llm.suffix_array import common_prefix_runs, build_suffix_array
from tallywatch.operators.joins import lookup_join
from tallywatch.session import materialize

_PARSED_PAGE_TYPE = pa.struct(
    [
        ("texts", pa.binary()),
        ("slots", pa.list_(pa.int64())),
        ("declared", pa.list_(pa.int8())),
        ("article", pa.int64()),
    ]
)
_ARTICLE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("host", "shard", "article", "content")]
)
_SUBSTRING_SCHEMA = pa.schema(
    [
        ("host", pa.int64()),
        ("shard", pa.int64()),
        ("shards", pa.int64()),
        ("host_articles", pa.int64()),
        ("substring", pa.int64()),
        ("pages", pa.int64()),
        ("articles", pa.int64()),
        ("least_article", pa.int64()),
        ("greatest_article", pa.int64()),
    ]
)
_REPEAT_SCHEMA = pa.schema(
    [
        ("host", pa.int64()),
        ("shard", pa.int64()),
        ("host_articles", pa.int64()),
        ("substring", pa.int64()),
        ("pages", pa.int64()),
        ("is_frequent", pa.bool_()),
        ("articles", pa.int64()),
    ]
)
_OUTPUT_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("text", pa.string()),
        ("repeated_blocks", pa.int64()),
        ("furniture_blocks", pa.int64()),
    ]
)


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying text as part of a host's template."""

    min_tokens: int = 6
    """Minimum length of a repeated substring. Each word and each end of a block is one token."""
    min_pages: int = 2
    min_coverage: float = 0.7
    """Minimum fraction of a block's words that repeats must cover."""
    min_host_pages: int = 5
    """On hosts with at least this many pages, text found in every article is also template text."""
    min_article_share: float = 0.85
    """Text in this fraction of distinct articles also counts, given ``min_host_pages`` articles."""


class _TokenStream(NamedTuple):
    """The pages of a shard, concatenated into one token sequence."""

    texts: pa.Array
    slots: np.ndarray
    declared: np.ndarray
    tokens: np.ndarray
    block_offsets: np.ndarray
    """Token offset of each block."""
    page_offsets: np.ndarray
    """Block offset of each page."""

    def substring_starts(self, length: int) -> np.ndarray:
        """Return the start positions of substrings of this length that fit within one page."""
        page_bounds = self.block_offsets[self.page_offsets]
        return concat_ranges(
            page_bounds[:-1], np.maximum(np.diff(page_bounds) - length + 1, 0)
        )

    def substring_hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a hash of each substring that is consistent across shards."""
        return combine_hashes(
            self.tokens[starts + offset] for offset in range(length)
        ).view(np.int64)


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Extract the main ``text`` from each row of ``pages`` (``page_id``, ``url``, ``html``).

    Each output row has the page's id and URL, and the article's blocks in page order, one per line.
    ``repeated_blocks`` counts blocks removed as repeats, and ``furniture_blocks`` counts additional
    blocks removed based on markup. Pages with the same longest block count as duplicates of one
    article. Articles quote and copy each other, so prose is removed only if it appears in nearly
    all of the host's distinct articles. Where the markup declares no prose, the block type with the
    most unique words is treated as prose.

    Null or empty HTML produces empty text, and pages without a host in their URL are grouped as one
    host. Duplicate rows get the same text. Other columns are ignored. ``shard_bytes`` limits the
    HTML size per suffix array, to within about one page, and does not affect the result.
    """
    sharded_df = _parse_and_shard(pages, shard_bytes)
    representatives_df = _select_representative_pages(sharded_df)

    def apply_per_shard(
        func: Callable, side_df: DataFrame, schema: pa.Schema
    ) -> DataFrame:
        cogrouped = sharded_df.groupBy("host", "shard").cogroup(
            side_df.groupBy("host", "shard")
        )
        return cogrouped.applyInArrow(
            lambda left, right: func(left, right), from_arrow_schema(schema)
        )

    repeats_df = _find_repeated_substrings(
        apply_per_shard(
            partial(_find_candidate_substrings, rule=rule),
            representatives_df,
            _SUBSTRING_SCHEMA,
        ),
        rule,
    )
    recount_input_df = repeats_df.unionByName(
        representatives_df, allowMissingColumns=True
    )
    article_count = F.sum("articles").over(Window.partitionBy("host", "substring"))
    is_common = F.col("is_frequent") & (
        article_count >= F.col("host_articles") * rule.min_article_share
    )
    recounted_df = apply_per_shard(
        partial(_recount_frequent_repeats, rule=rule), recount_input_df, _REPEAT_SCHEMA
    ).select("host", "shard", "substring", "pages", is_common.alias("is_common"))
    return apply_per_shard(
        partial(_remove_boilerplate, rule=rule), recounted_df, _OUTPUT_SCHEMA
    )


def _select_representative_pages(sharded_df: DataFrame) -> DataFrame:
    """Return the ``shard`` and ``content`` of one page per article, with ``host_articles``."""
    articles_df = sharded_df.groupBy("host", "shard").applyInArrow(
        lambda table: table.select(_ARTICLE_SCHEMA.names).cast(_ARTICLE_SCHEMA),
        from_arrow_schema(_ARTICLE_SCHEMA),
    )
    representatives_df = (
        articles_df.where("article IS NOT NULL")
        .groupBy("host", "article")
        .agg(F.min(F.struct("content", "shard")).alias("lead"))
        .select("host", "lead.*")
    )
    article_counts_df = representatives_df.groupBy("host").agg(
        F.count("*").alias("host_articles")
    )
    return lookup_join(representatives_df, article_counts_df, ["host"])


def _find_repeated_substrings(
    candidates_df: DataFrame, rule: BoilerplateRule
) -> DataFrame:
    """Find substrings shared by distinct pages, replicating ``is_frequent`` ones to every shard.

    A shard omits a substring only if it occurs in less than half the required fraction of its
    articles. If it meets the threshold for the host, the other shards therefore report at least
    half the required count.
    """
    # A substring has one row per shard here, regardless of how many pages contain it.
    substring_window = Window.partitionBy("host", "substring")
    host_aggregates = {
        "pages": F.sum("pages").over(substring_window),
        "articles": F.sum("articles").over(substring_window),
        "host_articles": F.max("host_articles").over(substring_window),
        "distinct": F.min("least_article").over(substring_window)
        < F.max("greatest_article").over(substring_window),
        "is_first": F.col("shard") == F.min("shard").over(substring_window),
    }
    is_frequent = (F.col("host_articles") >= rule.min_host_pages) & (
        F.col("articles") >= F.col("host_articles") * rule.min_article_share / 2
    )
    all_shards = F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)
    target_shards = F.when(~is_frequent, F.array("shard")).when(
        F.col("is_first"), all_shards
    )
    return (
        candidates_df.withColumns(host_aggregates)
        .where(F.col("distinct") & (F.col("pages") >= rule.min_pages) | is_frequent)
        .withColumn("is_frequent", is_frequent)
        .withColumn("shard", F.explode(target_shards))
        .select(*_REPEAT_SCHEMA.names)
    )


def _parse_and_shard(pages: DataFrame, shard_bytes: int) -> DataFrame:
    host_pattern = r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
    host_hash = F.xxhash64(
        F.lower(F.regexp_extract(sanitize_text("url"), host_pattern, 1))
    )
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        sanitize_text("html").alias("html"),
        host_hash.alias("host"),
    )
    host_stats_df = pages.groupBy("host").agg(
        F.count_if(F.col("html") != "").alias("host_pages"),
        F.ceil(F.sum(F.octet_length("html") + 100) / shard_bytes).alias("shards"),
    )
    parse_udf = F.arrow_udf(_parse_pages, from_arrow_type(_PARSED_PAGE_TYPE))
    parsed_df = pages.select(
        "page_id", "url", "host", parse_udf("html").alias("blocks")
    )
    shard = F.pmod(F.xxhash64("page_id", "url"), F.col("shards")).alias("shard")
    content_hash = F.xxhash64("blocks").alias("content")
    return parsed_df.join(materialize(host_stats_df), "host").select(
        "host",
        shard,
        "shards",
        "host_pages",
        "page_id",
        "url",
        content_hash,
        "blocks.*",
    )


def _parse_pages(pages: pa.Array) -> pa.Array:
    """Parse each page into blocks, compressing the text because it dominates the shuffle size.

    ``article`` is the hash of the longest block not marked ``FURNITURE``, or null if there is none.
    """
    compressor = zstandard.ZstdCompressor(level=1)

    def parse_page(html: pa.Scalar) -> tuple:
        blocks = extract_blocks(html.as_py())
        compressed_texts = compressor.compress(
            "\n".join(block.text for block in blocks).encode()
        )
        content_texts = (block.text for block in blocks if block.declared != FURNITURE)
        longest = max(
            content_texts,
            key=lambda text: (text.count(" "), _text_hash(text)),
            default=None,
        )
        slots = [block.slot for block in blocks]
        declared = [block.declared for block in blocks]
        return (
            compressed_texts,
            slots,
            declared,
            None if longest is None else _text_hash(longest),
        )

    return pa.array([parse_page(html) for html in pages], _PARSED_PAGE_TYPE)


def _text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _build_token_stream(pages: pa.Table) -> _TokenStream:
    decompressor = zstandard.ZstdDecompressor()
    page_lines = (
        decompressor.decompress(page).splitlines()
        for page in pages["texts"].to_pylist()
    )
    texts = pa.array([line for page in page_lines for line in page], pa.string())
    slots, declared = (pages[name].combine_chunks() for name in ("slots", "declared"))
    page_offsets = lengths_to_offsets(slots.value_lengths().to_numpy())
    slots = slots.flatten().to_numpy()
    declared = declared.flatten().to_numpy()

    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    block_offsets = lengths_to_offsets(word_counts + 2)
    tokens = np.repeat(slots.astype(np.uint64), word_counts + 2)
    tokens[concat_ranges(block_offsets[:-1] + 1, word_counts)] = hash_texts(
        words.vocabulary
    )[words.codes]
    return _TokenStream(texts, slots, declared, tokens, block_offsets, page_offsets)


def _find_candidate_substrings(
    pages: pa.Table, leads: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """Return the shard's candidate template substrings with their page and article counts."""
    stream = _build_token_stream(pages)
    page_bounds = stream.block_offsets[stream.page_offsets]
    is_valid_start = np.zeros(len(stream.tokens), bool)
    is_valid_start[stream.substring_starts(rule.min_tokens)] = True
    suffixes = build_suffix_array(stream.tokens)
    suffixes = suffixes[is_valid_start[suffixes]]
    run_offsets = common_prefix_runs(stream.tokens, suffixes, rule.min_tokens)

    page_indices = parent_indices(page_bounds)[suffixes]
    is_representative = _is_representative(pages, leads)
    run_indices, run_pages = np.divmod(
        sorted_distinct(parent_indices(run_offsets) << 32 | page_indices), 1 << 32
    )
    page_counts = np.bincount(run_indices)
    article_counts = np.bincount(
        run_indices[is_representative[run_pages]], minlength=len(page_counts)
    )
    article_hashes = pages["article"].fill_null(0).to_numpy()[page_indices]
    prose_prefix_sums = lengths_to_offsets(
        np.repeat(stream.declared == PROSE, np.diff(stream.block_offsets))
    )
    prose_token_counts = (
        prose_prefix_sums[suffixes + rule.min_tokens] - prose_prefix_sums[suffixes]
    )
    # Prose matters only if it is frequent in the host, which implies it is frequent in some shard.
    is_candidate = list_sums(prose_token_counts < rule.min_tokens, run_offsets)
    is_candidate |= page_counts == np.count_nonzero(np.diff(page_bounds))
    host_articles = leads["host_articles"][0].as_py() if len(leads) else 0
    if host_articles >= rule.min_host_pages:
        is_candidate |= article_counts >= len(leads) * rule.min_article_share / 2

    run_starts = run_offsets[:-1]
    columns = [
        *(
            np.full(is_candidate.sum(), pages[name][0].as_py())
            for name in ("host", "shard", "shards")
        ),
        np.full(is_candidate.sum(), host_articles),
        stream.substring_hashes(suffixes[run_starts[is_candidate]], rule.min_tokens),
        page_counts[is_candidate],
        article_counts[is_candidate],
        np.minimum.reduceat(article_hashes, run_starts)[is_candidate],
        np.maximum.reduceat(article_hashes, run_starts)[is_candidate],
    ]
    return pa.table(columns, _SUBSTRING_SCHEMA)


def _is_representative(pages: pa.Table, leads: pa.Table) -> np.ndarray:
    """Return a mask of the representative pages in ``leads``, marking only the first duplicate."""
    content_hashes, first_indices = np.unique(
        pages["content"].to_numpy(), return_index=True
    )
    mask = np.zeros(len(pages), bool)
    mask[first_indices] = np.isin(
        content_hashes, leads["content"].drop_null().to_numpy()
    )
    return mask


def _recount_frequent_repeats(
    pages: pa.Table, repeats_and_leads: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """Return all repeats, counting the shard's articles that contain each frequent one."""
    if not len(pages):
        return _REPEAT_SCHEMA.empty_table()
    repeats = repeats_and_leads.filter(pc.field("substring").is_valid())
    frequent_indices = np.flatnonzero(repeats["is_frequent"].to_numpy())
    article_counts = np.zeros(len(repeats), np.int64)
    representatives = pages.filter(_is_representative(pages, repeats_and_leads))
    if len(frequent_indices) and len(representatives):
        stream = _build_token_stream(representatives)
        starts = stream.substring_starts(rule.min_tokens)
        hashes = pa.array(stream.substring_hashes(starts, rule.min_tokens))
        match_indices = (
            pc.index_in(hashes, repeats["substring"].take(frequent_indices))
            .fill_null(-1)
            .to_numpy()
        )
        page_indices = parent_indices(stream.block_offsets[stream.page_offsets])[
            starts[match_indices >= 0]
        ]
        np.add.at(
            article_counts,
            sorted_distinct(
                frequent_indices[match_indices[match_indices >= 0]] << 32 | page_indices
            )
            >> 32,
            1,
        )
    return pa.table(
        [*(repeats[name] for name in _REPEAT_SCHEMA.names[:-1]), article_counts],
        _REPEAT_SCHEMA,
    )


def _remove_boilerplate(
    pages: pa.Table, repeats: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """Remove blocks covered by the host's repeated substrings, then those marked ``FURNITURE``."""
    stream = _build_token_stream(pages)
    starts = stream.substring_starts(rule.min_tokens)
    hashes = pa.array(stream.substring_hashes(starts, rule.min_tokens))
    word_counts = np.diff(stream.block_offsets) - 2

    def is_covered_by(substrings: np.ndarray) -> np.ndarray:
        match_starts = starts[
            pc.is_in(hashes, pa.array(substrings)).to_numpy(zero_copy_only=False)
        ]
        is_covered = np.zeros(len(stream.tokens), bool)
        is_covered[match_starts[:, None] + np.arange(rule.min_tokens)] = True
        is_covered[stream.block_offsets[:-1]] = is_covered[
            stream.block_offsets[1:] - 1
        ] = False
        return (
            list_sums(is_covered, stream.block_offsets, np.int64)
            >= rule.min_coverage * word_counts
        )

    substrings = repeats["substring"].to_numpy()
    sitewide_threshold = max(pages["host_pages"][0].as_py(), rule.min_host_pages)
    page_counts = repeats["pages"].to_numpy()
    is_common = repeats["is_common"].to_numpy()
    repeated_mask = is_covered_by(
        substrings[is_common | (page_counts >= rule.min_pages)]
    )
    common_mask = is_covered_by(
        substrings[is_common | (page_counts >= sitewide_threshold)]
    )
    furniture_mask = stream.declared == FURNITURE
    template_mask = np.where(
        _prose_mask(stream, word_counts * ~(repeated_mask | furniture_mask)),
        common_mask,
        repeated_mask,
    )

    content_mask = ~(template_mask | furniture_mask)
    lines = to_list_array(
        stream.texts.filter(content_mask),
        lengths_to_offsets(content_mask)[stream.page_offsets],
    )
    removed_counts = (
        list_sums(mask, stream.page_offsets, np.int64)
        for mask in (template_mask, ~content_mask & ~template_mask)
    )
    text = pc.binary_join(lines, "\n")
    return pa.table(
        [pages["page_id"], pages["url"], text, *removed_counts], _OUTPUT_SCHEMA
    )


def _prose_mask(stream: _TokenStream, unique_word_counts: np.ndarray) -> np.ndarray:
    """Return a mask of blocks marked ``PROSE`` or in the page's slot with the most unique words."""
    is_prose = stream.declared == PROSE
    for start, stop in pairwise(stream.page_offsets.tolist()):
        if unique_word_counts[start:stop].any():
            _, slot_indices = np.unique(stream.slots[start:stop], return_inverse=True)
            is_prose[start:stop] |= (
                slot_indices
                == np.bincount(slot_indices, unique_word_counts[start:stop]).argmax()
            )
    return is_prose
