"""Document fingerprints that follow edit distance: order MinHash.

A text's k-mers (runs of two words, and the last word) are numbered by occurrence, so that repeats
count. Each is hashed with its number, and the hash decides one of BUCKETS buckets. In each bucket
the two with the least hash are taken, put back into text order, and hashed as a tuple. Two texts
agree in a bucket when they share these k-mers in the same order, as texts at a small edit distance
mostly do.

All steps are expressions on arrays of longs. A long holds the upper bits of a hash and below them
the place in the text, so sorting longs puts equal k-mers side by side in text order.

Null and empty texts have an empty fingerprint; two of those are alike. Places are exact up to
2**PLACE_BITS words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_BITS = 6
BUCKETS = 1 << BUCKET_BITS
PLACE_BITS = 26
#: Hex digits for each bucket in a fingerprint; dashes stand for a bucket without k-mers.
DIGITS = 4
UNUSED = "-" * DIGITS


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _hash_of(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _place_of(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _bucket_of(packed: Column) -> Column:
    return F.shiftright(packed, 64 - BUCKET_BITS)


def _packed(value: Column, place: Column) -> Column:
    return F.shiftleft(_hash_of(value), PLACE_BITS).bitwiseOR(place.cast("long"))


def _kmers(words: Column) -> Column:
    """Sorted hashes of all k-mers, each with its place."""
    return F.sort_array(F.transform(
        words, lambda word, i: _packed(F.xxhash64(word, F.get(words, i + 1)), i)))


def _numbered(kmers: Column) -> Column:
    """Sorted hashes of the k-mers with their occurrence numbers, each with its place.

    The occurrence number is how many equal k-mers stand before one. Halving steps find it.
    """
    def hashed(x: Column, i: Column) -> Column:
        def equal(back: Column) -> Column:
            return F.coalesce(_hash_of(F.get(kmers, i - back)) == _hash_of(x), F.lit(False))

        steps = F.array(*[F.lit(1 << b) for b in range(PLACE_BITS - 1, -1, -1)])
        before = F.aggregate(steps, F.lit(0), lambda n, step: F.when(equal(n + step), n + step).otherwise(n))
        number = F.when(equal(F.lit(1)), before).otherwise(F.lit(0))
        return _packed(F.xxhash64(_hash_of(x), number), _place_of(x))

    return F.sort_array(F.transform(kmers, hashed))


def _least_two(numbered: Column) -> Column:
    """The first two of each bucket."""
    return F.filter(numbered, lambda x, i: F.coalesce(
        _bucket_of(F.get(numbered, i - 2)) != _bucket_of(x), F.lit(True)))


def _digits(least: Column) -> Column:
    """The digits of all buckets, from the first two of each."""
    def tuple_of(x: Column, i: Column) -> Column:
        after = F.get(least, i + 1)
        a, b = _hash_of(x), _hash_of(after)
        first = F.coalesce(_bucket_of(F.get(least, i - 1)) != _bucket_of(x), F.lit(True))
        pair = F.coalesce(_bucket_of(after) == _bucket_of(x), F.lit(False))
        hashed = (F.when(~pair, F.xxhash64(a)).when(_place_of(x) < _place_of(after), F.xxhash64(a, b))
                  .otherwise(F.xxhash64(b, a)))
        digits = F.substring(F.hex(hashed.bitwiseOR(F.lit(-1 << 63))), -DIGITS, DIGITS)
        return F.when(first, F.struct(_bucket_of(x).alias("bucket"), digits.alias("digits")))

    tuples = F.filter(F.transform(least, tuple_of), lambda x: x.isNotNull())
    buckets = F.sequence(F.lit(-BUCKETS // 2), F.lit(BUCKETS // 2 - 1))
    return _let(F.map_from_entries(tuples), lambda found: F.array_join(F.transform(
        buckets, lambda b: F.coalesce(F.try_element_at(found, b.cast("long")), F.lit(UNUSED))), ""))


def fingerprint(text: Column) -> Column:
    """BUCKETS groups of DIGITS characters; an empty string for a null or empty text."""
    steps = _let(F.split(text, r"\s+"), lambda words: _let(_kmers(words), lambda kmers: _let(
        _numbered(kmers), lambda numbered: _let(_least_two(numbered), _digits))))
    return F.when(F.length(text) > 0, steps).otherwise(F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Share of the buckets in use where two fingerprints agree; 1 for equal ones."""
    buckets = F.sequence(F.lit(0), F.lit(BUCKETS - 1))

    def part(x: Column, i: Column) -> Column:
        return F.substr(x, i * DIGITS + 1, F.lit(DIGITS))

    agree = F.size(F.filter(buckets, lambda i: (part(a, i) == part(b, i)) & (part(a, i) != UNUSED)))
    used = F.size(F.filter(buckets, lambda i: (part(a, i) != UNUSED) | (part(b, i) != UNUSED)))
    return F.when(a == b, F.lit(1.0)).otherwise(agree / used)
