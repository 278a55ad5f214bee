"""I-Match fingerprints with randomised lexicons, implemented with DataFrame expressions only.

Each text is reduced to its distinct terms with mid-range inverse document frequency (IDF), which
are sorted and hashed. The hash is therefore insensitive to word order, very common words and rare
typos (Chowdhury et al., 2002). This is repeated for random subsets of the lexicon, some of which
exclude the terms an edit changed (Kolcz, Chowdhury and Alspector, 2004). Several subset sizes are
used because large subsets tolerate only small edits and small subsets are empty for short texts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.rows import sanitize_text
from tallywatch.session import materialize

# Each scale is (divisor, number of subsets); each subset samples 1/divisor of the lexicon.
_SCALES = ((4, 4), (16, 16), (64, 16), (256, 16), (1024, 16), (4096, 16), (16384, 16))
_SCALE_RATIO = 4
_CODE_SPACE_SIZE = 1 << 62
_MAX_BROADCAST_TERMS = 2_000_000
_SEPARATOR = ":"


@dataclass(frozen=True)
class Lexicon:
    """The hash code of each ``term`` in the IDF range, and the number of terms."""

    terms: DataFrame
    size: int


def fit_lexicon(docs: DataFrame, min_idf: float = 2.0, max_idf: float = 9.0) -> Lexicon:
    """Build a lexicon of the terms whose IDF is between ``min_idf`` and ``max_idf``.

    IDF is ``ln(documents / documents with the term)``, and a term is a lowercased run of letters
    and digits. All rows are counted, including duplicate and empty ones. The defaults keep terms
    found in about 1 in 7 to 1 in 8,000 documents.
    """
    idf = F.log(F.lit(float(docs.count())) / F.col("count"))
    doc_terms_df = docs.select(F.explode(_extract_terms()).alias("word")).select(
        _term_code("word").alias("term")
    )
    doc_freq_df = doc_terms_df.groupBy("term").count()
    terms_df = materialize(
        doc_freq_df.filter(idf.between(min_idf, max_idf)).select("term")
    )
    return Lexicon(terms_df, terms_df.count())


def fingerprint(
    docs: DataFrame, lexicon: Lexicon, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``docs`` with the ``text`` column replaced by a ``fingerprint`` column.

    A fingerprint is a colon-separated list of hex hashes: one for the full lexicon, then one per
    subset (empty if the text has no terms in that subset). Equal texts have equal fingerprints. A
    text with no lexicon terms, such as a null or empty one, falls back to a hash of the text itself
    and so matches only exact duplicates. Every row is returned, including duplicates.

    ``keys`` are columns that uniquely identify most rows. They do not affect the result, and an
    input that is already partitioned by some of them is not shuffled again.
    """
    aliases = {key: f"key_{index}" for index, key in enumerate(keys)}
    # Project before exploding: expressions selected alongside a generator are re-evaluated per output row.
    tokenized_df = docs.select(
        *(F.col(key).alias(alias) for key, alias in aliases.items()),
        F.xxhash64(sanitize_text()).alias("text_hash"),
        F.struct("*").withField("text", F.lit("")).alias("row"),
        _extract_terms().alias("words"),
    )
    words_df = tokenized_df.select(
        "*", F.posexplode_outer("words").alias("place", "word")
    )
    is_first = F.coalesce("place", F.lit(0)) == 0
    lexicon_df = (
        F.broadcast(lexicon.terms)
        if lexicon.size <= _MAX_BROADCAST_TERMS
        else lexicon.terms
    )
    grouped_df = (
        words_df.join(lexicon_df, _term_code("word") == F.col("term"), "left")
        .filter(F.col("term").isNotNull() | is_first)
        .withColumn("row", F.when(is_first, F.col("row")))
        .groupBy(*aliases.values(), "text_hash")
        .agg(
            F.sort_array(F.array_distinct(F.collect_list("term"))).alias("terms"),
            F.collect_list("row").alias("rows"),
        )
    )
    signatures_df = grouped_df.withColumn("signature", _signature()).withColumn(
        "row", F.explode("rows")
    )
    output_cols = (
        (F.col(aliases[name]) if name in aliases else F.col("row")[name]).alias(name)
        for name in docs.columns
        if name.lower() not in ("text", "fingerprint")
    )
    return signatures_df.select(*output_cols, F.col("signature").alias("fingerprint"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two term sets from their fingerprints.

    A subset's hashes match if it contains shared terms and no others. Summed over all scales, the
    fractions of matching subsets are expected to equal the logarithm of ``1 / (1 - similarity)``
    in base ``_SCALE_RATIO``. Fingerprints whose full-lexicon hashes match have similarity 1.
    """
    left_hashes = F.split(left, _SEPARATOR)
    right_hashes = F.split(right, _SEPARATOR)
    matches = F.zip_with(
        left_hashes, right_hashes, lambda a, b: ((a == b) & (a != "")).cast("double")
    )
    weights = F.lit(
        [
            0.0,
            *(
                1 / num_subsets
                for _, num_subsets in _SCALES
                for _ in range(num_subsets)
            ),
        ]
    )
    weighted_matches = F.zip_with(matches, weights, lambda a, b: a * b)
    total = F.aggregate(weighted_matches, F.lit(0.0), lambda acc, x: acc + x)
    estimate = 1 - F.exp(-math.log(_SCALE_RATIO) * total)
    return F.when(left_hashes[0] == right_hashes[0], 1.0).otherwise(estimate)


def _extract_terms() -> Column:
    words = F.split(F.lower(sanitize_text()), r"[^\p{L}\p{N}]+")
    return F.array_remove(F.array_distinct(words), "")


def _term_code(word_col: str) -> Column:
    """Hash a word to an odd code below ``_CODE_SPACE_SIZE``, so any code range is a random subset."""
    return F.shiftrightunsigned(F.xxhash64(word_col), 2).bitwiseOR(1)


def _subset_ranges() -> Iterator[tuple[int, int]]:
    """Yield the code range of each subset. Ranges are contiguous and wrap around the code space."""
    start = 0
    for divisor, num_subsets in _SCALES:
        for _ in range(num_subsets):
            yield start, start + _CODE_SPACE_SIZE // divisor
            start = (start + _CODE_SPACE_SIZE // divisor) % _CODE_SPACE_SIZE


def _signature() -> Column:
    """Build the fingerprint from the sorted ``terms`` array, where each subset is a contiguous slice."""
    bounds = sorted({bound for code_range in _subset_ranges() for bound in code_range})
    lows, highs = (
        F.lit([*map(bounds.index, endpoints)]) for endpoints in zip(*_subset_ranges())
    )

    # Bounds are even and terms are odd, so the sorted positions of the even values give the number
    # of terms before each bound.
    merged = F.sort_array(F.concat("terms", F.lit(bounds)))
    bound_positions = F.array_compact(
        F.transform(merged, lambda code, pos: F.when(code % 2 == 0, pos))
    )
    term_offsets = F.transform(
        bound_positions, lambda pos, bound_index: pos - bound_index
    )

    def hash_subsets(offsets: Column) -> Column:
        return F.zip_with(
            lows, highs, lambda low, high: _slice_hash(offsets[low], offsets[high])
        )

    full_hash = F.when(F.size("terms") > 0, F.xxhash64("terms")).otherwise(
        F.col("text_hash")
    )
    return F.concat_ws(
        _SEPARATOR,
        F.hex(full_hash),
        F.transform(F.array(term_offsets), hash_subsets)[0],
    )


def _slice_hash(start: Column, stop: Column) -> Column:
    terms = F.slice("terms", start + 1, stop - start)
    return F.when(
        stop > start, F.hex(F.shiftrightunsigned(F.xxhash64(terms), 24))
    ).otherwise("")
