"""Document fingerprints by consistent weighted sampling (Ioffe, "Improved Consistent Sampling", 2010).

For each sample, a term of weight ``w`` draws ``r`` and ``c`` from Gamma(2, 1) and ``beta`` from U(0, 1), all
seeded by the term. Its level is ``t = floor(ln(w) / r + beta)`` and its score ``c / exp(r * (t - beta + 1))``;
the sample is the term and level with the least score. Two documents agree on a sample with a probability equal
to their generalised Jaccard similarity, ``sum(min(w, w')) / sum(max(w, w'))``.

With four uniform draws, ``r = -ln(u1 * u2)``, ``beta = -ln(u1) / r`` and ``c = -ln(u3 * u4)`` have just these
distributions and are independent, and the score becomes ``c * u2 * (u1 * u2) ** t``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    ln,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

_SAMPLE_BITS = 16
_SAMPLES_PER_LONG = 64 // _SAMPLE_BITS
_SAMPLE_MASK = (1 << _SAMPLE_BITS) - 1
# The least score times the document's total weight is exponentially distributed, so it exceeds this with a
# probability of 2e-9. A term whose score is certainly above it needs no logarithm.
_SCORE_CUTOFF = 20.0


def term_weights(documents: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """A row per distinct word of each text: the keys, the word's hash ``term``, its count ``weight`` and the
    text's ``total_weight``. Words are counted within the row, so nothing is shuffled.

    Words are lower-cased runs of letters and digits. A text without any has one term, the same for all of them.
    """
    words = array_remove(
        split(lower(coalesce("text", lit(""))), r"[^\p{L}\p{M}\p{N}]+"), ""
    )
    rows = documents.select(
        *keys, sort_array(transform(words, lambda word: xxhash64(word))).alias("_terms")
    )
    terms = col("_terms")
    ends = col("_ends")
    total = greatest(size("_terms"), lit(1))

    def ends_run(end: Column) -> Column:
        return (end == total) | (get(terms, end) != get(terms, end - 1))

    def run(end: Column, index: Column) -> Column:
        count = end - coalesce(get(ends, index - 1), lit(0))
        return struct(
            coalesce(get(terms, end - 1), lit(0)).alias("term"), count.alias("weight")
        )

    rows = rows.withColumn("_ends", F.filter(sequence(lit(1), total), ends_run))
    rows = rows.select(
        *keys, transform(ends, run).alias("_runs"), total.alias("total_weight")
    )
    # A plain inline would add a filter on the array's size, and so compute the array twice.
    return rows.select(*keys, inline_outer("_runs"), "total_weight")


def weighted_fingerprints(
    terms: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """The keys and a ``fingerprint`` per document, from rows like those of ``term_weights`` with any positive weights.

    A fingerprint has four hexadecimal digits per sample, so unrelated samples agree once in 65,536 times.
    """
    if samples <= 0 or samples % _SAMPLES_PER_LONG:
        raise ValueError(f"samples must be a positive multiple of {_SAMPLES_PER_LONG}")
    weight = col("weight")
    total = col("total_weight")
    sample = col("_sample")
    level = col("_level")
    draws = terms.select(
        *keys,
        "term",
        weight,
        total,
        explode(lit(list(range(samples)))).alias("_sample"),
    )
    seed = xxhash64("term", sample)
    u1, u2, u3, u4 = *_uniform_pair(seed), *_uniform_pair(xxhash64(seed))

    below_first_step = weight * u2 < 1
    least_possible = (
        (1 - u3 * u4) * u2 * when(below_first_step, 1.0).otherwise(u1 / weight)
    )
    exact_level = floor(ln(weight / u1) / -ln(u1 * u2))
    contenders = draws.filter(least_possible * total < _SCORE_CUTOFF).withColumn(
        "_level", when(below_first_step & (weight >= 1), 0).otherwise(exact_level)
    )
    score = (
        -ln(u3 * u4)
        * u2
        * when(level == 0, 1.0).otherwise(F.pow(u1 * u2, level))
        * total
    )

    # With the score in the high bits and the sample's value in the low ones, a plain minimum picks the winner.
    rank = shiftleft(
        (least(score, lit(_SCORE_CUTOFF)) * 2.0**40).cast("long"), _SAMPLE_BITS
    )
    entry = rank.bitwiseOR(xxhash64("term", level, sample).bitwiseAND(_SAMPLE_MASK))
    winners = contenders.groupBy(*keys, sample).agg(
        F.min(entry).bitwiseAND(_SAMPLE_MASK).alias("_value")
    )

    placed = call_function(
        "shiftleft", col("_value"), sample % _SAMPLES_PER_LONG * _SAMPLE_BITS
    )
    longs = (
        bit_or(
            when(
                sample.between(first, first + _SAMPLES_PER_LONG - 1), placed
            ).otherwise(0)
        )
        for first in range(0, samples, _SAMPLES_PER_LONG)
    )
    digits = lower(concat(*(lpad(F.hex(value), 16, "0") for value in longs)))
    return winners.groupBy(*keys).agg(digits.alias("fingerprint"))


def fingerprint_documents(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """The keys and a ``fingerprint`` of each whole text, whose terms are its words weighted by their counts.

    Texts with the same words in any order get the same fingerprint; so do null, empty and wordless texts. Rows
    with the same keys, null included, give one row. No documents give no rows.
    """
    return weighted_fingerprints(term_weights(documents, keys), keys, samples)


def estimate_similarity(a: Column | str, b: Column | str) -> Column:
    """The share of samples on which two fingerprints agree: an estimate of the generalised Jaccard similarity."""
    one_sample = lit("." * (_SAMPLE_BITS // 4))
    agreements = zip_with(
        *(regexp_extract_all(side, one_sample, 0) for side in (a, b)),
        lambda x, y: x == y,
    )
    return size(array_remove(agreements, False)) * (_SAMPLE_BITS // 4) / length(a)


def _uniform_pair(bits: Column) -> tuple[Column, Column]:
    """Two numbers strictly between 0 and 1, from the halves of 64 random bits."""
    halves = shiftrightunsigned(bits, 32), bits.bitwiseAND(0xFFFFFFFF)
    return tuple((half + 0.5) * 2.0**-32 for half in halves)
