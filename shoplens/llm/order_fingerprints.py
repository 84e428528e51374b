"""Text fingerprints that follow edit distance: Order MinHash in column functions.

A text's k-mers are its pairs of neighbouring words, or of neighbouring characters
if its words are longer than ``LONG_WORD`` characters on average, as in languages
written without spaces. They are dealt into
``BINS`` bins by hash; each bin keeps its two smallest k-mers, where equal k-mers
count as separate occurrences in the order of the text, and hashes the two in
text order. Inserting, removing or moving words changes only the bins whose
smallest k-mers are touched, so the share of equal bins follows the edit
distance and, unlike a set comparison, notices reordering.

Everything runs as built-in column functions.

Defined results for odd input: a null text counts as empty, and two empty texts
are alike (1.0); equal texts have equal fingerprints; texts may have 16,777,216
words (or characters, where these are counted) at most, beyond which fingerprints
no longer follow edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table

BIN_BITS = 6
BINS = 1 << BIN_BITS
#: Average characters a word beyond which characters are compared instead.
LONG_WORD = 25
_POSITION_BITS = 24


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add the array ``out`` of at most ``BINS`` signatures of column ``text``."""
    position = (1 << _POSITION_BITS) - 1
    hash_only = f"~{position}L"
    bin_of = 63 - BIN_BITS
    steps_back = f"array({', '.join(str(1 << b) for b in reversed(range(_POSITION_BITS)))})"
    same = f"coalesce(get(_sorted, k - ({{}})) & {hash_only} = x & {hash_only}, false)"
    steps = [
        {"_words": f"split(coalesce(`{text}`, ''), '[\\\\t-\\\\r ]+')"},
        {"_words": f"if(length(`{text}`) > {LONG_WORD} * size(_words), split(`{text}`, ''), _words)"},
        # Hash and position as one positive number: sorting puts equal k-mers side by side in text order.
        {
            "_sorted": "sort_array(transform(_words, (w, i) -> "
            f"(shiftrightunsigned(xxhash64(w, get(_words, i + 1)), 1) & {hash_only}) | i))"
        },
        # The occurrence number is the number of equal k-mers before, found by halving steps.
        # Later occurrences are hashed with it; sorting again puts each bin's smallest ones first.
        {
            "_placed": f"sort_array(transform(_sorted, (x, k) -> if({same.format('1')}, (shiftrightunsigned(xxhash64("
            f"x & {hash_only}, aggregate({steps_back}, 0, (n, s) -> if({same.format('n + s')}, n + s, n))), 1) "
            f"& {hash_only}) | (x & {position}L), x)))"
        },
        {
            "_smallest": f"filter(_placed, (x, k) -> k < 2 or shiftright(x, {bin_of}) <> "
            f"shiftright(get(_placed, k - 2), {bin_of}))"
        },
        {
            "_pairs": "transform(_smallest, (x, k) -> struct("
            f"k = 0 or shiftright(x, {bin_of}) <> shiftright(get(_smallest, k - 1), {bin_of}) as first, x as a, "
            f"if(shiftright(x, {bin_of}) = shiftright(get(_smallest, k + 1), {bin_of}), get(_smallest, k + 1), x) as b))"
        },
        {
            out: "transform(filter(_pairs, p -> p.first), p -> lpad(hex(xxhash64("
            f"if(p.a & {position}L <= p.b & {position}L, p.a, p.b) & {hash_only}, "
            f"if(p.a & {position}L <= p.b & {position}L, p.b, p.a) & {hash_only}) & {position}L), 6, '0'))"
        },
    ]
    columns = [F.col(f"`{c}`") for c in df.columns]
    for step in steps:
        df = df.withColumns({name: F.expr(sql) for name, sql in step.items()})
    return df.select(*columns, out)


def likeness(a: str, b: str) -> Column:
    """Share of equal signatures of two fingerprints, 0 to 1."""
    # Two bins may share a signature, so repeats are left out on both sides.
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(F.array_distinct(a)) + F.size(F.array_distinct(b)))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, signatures`` of the documents table."""
    return with_fingerprint(load_table(spark, data_dir, "documents").select("doc_id", "text"), "text", "signatures").drop("text")
