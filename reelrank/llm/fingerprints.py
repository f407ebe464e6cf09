"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz, Chowdhury and Alspector, 2004).

The lexicon holds the terms with mid-range inverse document frequency (IDF): common terms say little about a text,
and rare ones are often noise. A signature is the hash of a text's sorted lexicon terms. Changing a single term
changes it, so additional signatures are computed over random subsets of the lexicon; the smaller a subset, the
larger the edit its signature is likely to tolerate. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    inline,
    length,
    lit,
    log,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reelrank.llm.columns import ROW, let, unpack_row, pack_row, text_or_empty
from reelrank.operators.joins import lookup_join
from reelrank.runtime import Limit
from reelrank.sources.scratch import stage

# Lexicons up to this size are inlined in the query plan, which avoids shuffling the texts. Larger ones are joined.
MAX_INLINE_TERMS = Limit("spark.reelrank.llm.inlineTerms", 100_000)

# Subset terms and subset signatures are each packed into a long: the subset id, followed by this many hash bits.
_HASH_BITS = 32
_WIDE_DIGITS = 16
_TERMS_PER_PAGE = 4


@dataclass(frozen=True)
class IMatchConfig:
    """Configuration for I-Match fingerprints.

    The lexicon contains the terms whose ``ln(documents / documents with the term)`` is between ``min_idf`` and
    ``max_idf``. Its size is therefore at most ``exp(max_idf)`` times the average number of distinct terms per document,
    regardless of corpus size. For each ``n`` in ``deals``, the whole lexicon is randomly partitioned into ``n``
    subsets, so every term belongs to exactly one subset per partitioning.
    """

    min_idf: float = math.log(10)
    max_idf: float = math.log(1_000)
    deals: tuple[int, ...] = (8, 128)
    seed: int = 0


def fit_lexicon(docs: DataFrame, config: IMatchConfig = IMatchConfig()) -> DataFrame:
    """Return the lexicon's ``term`` and ``idf``, computed over all of ``docs``, including duplicate and null texts.

    Terms are lowercased runs of letters and digits. Terms that occur in only one document are always excluded.
    """
    doc_freqs = (
        docs.select(explode(_distinct_terms(text_or_empty())).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = log(lit(docs.count()) / col("count"))
    is_lexicon_term = (col("count") > 1) & idf.between(config.min_idf, config.max_idf)
    return stage(doc_freqs.where(is_lexicon_term).select("term", idf.alias("idf")))


def with_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    config: IMatchConfig = IMatchConfig(),
    *,
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of column ``text`` as column ``name``, replacing any existing column with that name.

    A fingerprint is a colon-separated list of hex signatures. The first covers all of the text's terms, so that short
    texts without a lexicon term don't all collide. Next come the full-lexicon signature and each subset's signature,
    prefixed with the subset id; each is omitted if the text has no term in that set. The fingerprint depends only on
    the full text, so every row is returned, ids may be null or duplicated, and identical texts get identical
    fingerprints. Null text is treated as empty, and empty input gives empty output.
    """
    rows = _with_lexicon_terms(
        pack_row(docs, terms=_distinct_terms(text_or_empty(text))), lexicon
    )
    all_terms_hash = aggregate(
        "terms", lit(0).cast("long"), lambda acc, term: acc.bitwiseXOR(xxhash64(term))
    )
    hashes = sort_array(
        transform("known", lambda term: xxhash64(term, lit(config.seed)))
    )
    rows = _with_optimizer_barrier(rows, of_all=all_terms_hash, hashes=hashes)
    lexicon_hash = when(size("hashes") > 0, xxhash64("hashes"))
    wide_signatures = array(
        *(
            lpad(F.hex(hash_col), _WIDE_DIGITS, "0")
            for hash_col in (col("of_all"), lexicon_hash)
        )
    )
    rows = _with_optimizer_barrier(
        rows, wide=wide_signatures, dealt=_assign_subsets(col("hashes"), config)
    )
    rows = rows.withColumn("bounds", _subset_bounds(col("dealt")))
    return unpack_row(
        rows,
        **{
            name: concat_ws(
                ":", "wide", _subset_signatures(col("dealt"), col("bounds"))
            )
        },
    )


def lexicon_signature(fingerprint: Column) -> Column:
    """Extract the signature shared by texts with the same lexicon terms, or null if the text has none."""
    return get(split(fingerprint, ":", 3), 1)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures in two fingerprints, over the subsets where either text has a term."""

    def get_subset_id(signature: Column) -> Column:
        subset_id = F.left(signature, length(signature) - _HASH_BITS // 4)
        return when(length(signature) < _WIDE_DIGITS, subset_id).otherwise("lexicon")

    def get_subset_ids(signatures: Column) -> Column:
        return transform(F.slice(signatures, 2, size(signatures)), get_subset_id)

    def compute_similarity(pair: Column) -> Column:
        n_subsets = 1 + size(
            array_union(get_subset_ids(pair[0]), get_subset_ids(pair[1]))
        )
        return size(array_intersect(pair[0], pair[1])) / n_subsets

    return let(array(split(left, ":"), split(right, ":")), compute_similarity)


def _distinct_terms(text: Column) -> Column:
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def _with_lexicon_terms(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add a ``known`` column with each row's ``terms`` that are in the lexicon."""
    n_terms = lexicon.count()
    if n_terms <= MAX_INLINE_TERMS.of(rows.sparkSession):
        return rows.withColumn(
            "known", F.filter("terms", _build_lexicon_predicate(lexicon, n_terms))
        )
    keyed = stage(rows.withColumn("key", sha2(array_join("terms", " "), 256)))
    matched_terms = lookup_join(
        keyed.select("key", explode("terms").alias("term")), lexicon, "term", "semi"
    )
    return lookup_join(
        keyed,
        matched_terms.groupBy("key").agg(collect_set("term").alias("known")),
        "key",
        "left",
    )


def _build_lexicon_predicate(
    lexicon: DataFrame, n_terms: int
) -> Callable[[Column], Column]:
    """Build a membership predicate for a small lexicon.

    A single constant-folded JSON literal is much cheaper to plan than a list of literals.
    """
    n_buckets = n_terms // _TERMS_PER_PAGE + 1
    term_hashes = lexicon.select(
        pmod(xxhash64("term"), n_buckets).alias("page"), xxhash64("term").alias("code")
    )
    placeholders = lexicon.sparkSession.range(n_buckets, numPartitions=1).withColumn(
        "code", lit(None)
    )
    buckets = (
        term_hashes.union(placeholders)
        .groupBy("page")
        .agg(collect_list("code").alias("codes"))
    )
    (buckets_json,) = buckets.agg(
        to_json(sort_array(collect_list(struct("page", "codes")))["codes"])
    ).first()
    hash_table = from_json(lit(buckets_json), "array<array<long>>")
    return lambda term: array_contains(
        hash_table[pmod(xxhash64(term), n_buckets).cast("int")], xxhash64(term)
    )


def _with_optimizer_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Replace the intermediate columns using a generator, so the optimizer cannot inline them into a later lambda."""
    return rows.select(
        ROW,
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def _pack_subset_hash(subset_id: Column, hash_col: Column) -> Column:
    return shiftleft(subset_id, _HASH_BITS) + shiftrightunsigned(
        hash_col, 64 - _HASH_BITS
    )


def _subset_id_at(packed_hashes: Column, index: Column) -> Column:
    return shiftright(get(packed_hashes, index), _HASH_BITS)


def _assign_subsets(hashes: Column, config: IMatchConfig) -> Column:
    """Pack each term hash with its subset id, once per partitioning, and sort so that each subset is contiguous."""

    def partition_terms(first_id: int, n_subsets: int) -> Column:
        return transform(
            hashes,
            lambda h: _pack_subset_hash(
                first_id + pmod(xxhash64(h, lit(first_id)), n_subsets), h
            ),
        )

    partitionings = map(
        partition_terms, accumulate(config.deals, initial=1), config.deals
    )
    return sort_array(concat(array().cast("array<long>"), *partitionings))


def _subset_bounds(packed_hashes: Column) -> Column:
    indices = sequence(lit(0), size(packed_hashes))
    return F.filter(
        indices,
        lambda i: ~_subset_id_at(packed_hashes, i).eqNullSafe(
            _subset_id_at(packed_hashes, i - 1)
        ),
    )


def _subset_signatures(packed_hashes: Column, bounds: Column) -> Column:
    """Compute a signature for the terms between each pair of consecutive bounds. The last bound yields null."""

    def compute_signature(start: Column, end: Column) -> Column:
        # A slice would copy the whole array for each subset.
        subset_hashes = transform(sequence(start, end - 1), lambda i: packed_hashes[i])
        return F.hex(
            _pack_subset_hash(
                _subset_id_at(packed_hashes, start), xxhash64(subset_hashes)
            )
        )

    return zip_with(bounds, F.slice(bounds, 2, size(bounds)), compute_signature)
