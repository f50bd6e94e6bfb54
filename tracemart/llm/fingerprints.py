"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019). No Python code runs on executors.

Each k-mer is tagged with its occurrence number to make it unique. For each of several random permutations, the first
few k-mers are selected, sorted by text position, and hashed as a tuple. Two texts match on a tuple only if they share
those k-mer occurrences in the same order. Unlike plain MinHash, this detects reordered and repeated text.

All permutations share one sort: k-mers are placed on a hash ring, and each permutation reads it from its own offset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.text import column
from tracemart.llm.tables import select_texts

# A k-mer is packed into one long: hash in the high bits, position in these low bits, which fit any string's word count.
_POSITION_BITS = 30
_PLACE = 2**_POSITION_BITS - 1
_HASH = -(2**_POSITION_BITS)


def _count_below(sorted_array: str, limit: str) -> str:
    """Build a SQL binary search that counts the elements below ``limit`` in an ascending array."""
    next_count = "below + shiftleft(1, bit)"
    return f"aggregate(bits, 0, (below, bit) -> if(get({sorted_array}, {next_count} - 1) < {limit}, {next_count}, below))"


def with_signature(
    df: DataFrame,
    k: int = 2,
    tuple_size: int = 2,
    tuples: int = 64,
    seed: int = 0,
    text: str = "text",
) -> DataFrame:
    """Replace the ``text`` column with its ``signature``, an array of ``tuples`` integers.

    A k-mer is ``k`` whitespace-delimited words, compared exactly; k-mers at the end of the text are shorter.
    Null, empty and blank texts all have the same signature. Texts with fewer than ``tuple_size`` k-mers
    reuse them. Any existing ``signature`` column is overwritten, and all other columns are preserved.
    """
    if min(k, tuple_size, tuples) < 1:
        raise ValueError("k, tuple_size and tuples must be positive")
    other_cols = list(map(column, df.drop(text, "signature").columns))
    next_words = "".join(f", get(words, place + {shift})" for shift in range(1, k))
    is_repeat = f"get(kmers, rank - 1) & {_HASH}L = kmer & {_HASH}L"
    occurrence = (
        f"if({is_repeat}, rank - {_count_below('kmers', f'kmer & {_HASH}L')}, 0)"
    )
    unique_kmer = (
        f"xxhash64({seed}, kmer & {_HASH}L, {occurrence}) & {_HASH}L | kmer & {_PLACE}"
    )
    selected_kmers = f"transform(sequence(first, first + {tuple_size - 1}), rank -> ring[rank % size(ring)])"
    unpack_kmer = f"kmer -> struct(kmer & {_PLACE} AS place, kmer & {_HASH}L AS hash)"
    ring_offset = _count_below("ring", f"xxhash64({seed}, entry) & {_HASH}L")
    ring_offsets = f"transform(sequence(1, {tuples}), entry -> {ring_offset})"
    signature = f"transform({ring_offsets}, first -> hash(sort_array(transform({selected_kmers}, {unpack_kmer})).hash))"

    # Spark's subexpression elimination does not apply to lambda functions, so each array gets its own projection.
    # Exploding a single-element array blocks pushdown of a caller's filter, which would collapse the projections again.
    words = F.array_append(
        F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), ""), ""
    )
    return (
        df.select(F.struct(*other_cols).alias("others"), words.alias("words"))
        .selectExpr(
            "others",
            f"sort_array(transform(words, (word, place) -> xxhash64(word{next_words}) & {_HASH}L | place)) AS kmers",
            "sequence(int(log2(size(words) + 0.5)), 0) AS bits",
        )
        .selectExpr(
            "others",
            "bits",
            f"sort_array(transform(kmers, (kmer, rank) -> {unique_kmer})) AS ring",
        )
        .selectExpr("others.*", f"explode(array({signature})) AS signature")
    )


def signature_similarity(signature: Column | str, other: Column | str) -> Column:
    """Return the fraction of tuples that match between two signatures (0 to 1). It decreases with edit distance."""
    return F.size(
        F.array_remove(F.zip_with(signature, other, lambda a, b: a == b), False)
    ) / F.size(signature)


def signature_to_hex(signature: Column | str) -> Column:
    """Encode the signature as a hex string, with eight digits per tuple."""
    digits = F.transform(
        signature,
        lambda value: F.lpad(F.hex(value.cast("long").bitwiseAND(2**32 - 1)), 8, "0"),
    )
    return F.lower(F.array_join(digits, ""))


def fingerprint_documents(docs: DataFrame, **signature_options: int) -> DataFrame:
    """Return each document's ``doc_id``, ``signature`` (see :func:`with_signature`) and hex ``fingerprint``."""
    return with_signature(select_texts(docs), **signature_options).withColumn(
        "fingerprint", signature_to_hex("signature")
    )
