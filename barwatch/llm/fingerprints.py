"""Order MinHash fingerprints of texts, as column expressions.

Runs of words are numbered by occurrence, so that a repeated run counts each time. Hashes deal them to
bins; each bin keeps the smallest few in the order in which they stand in the text, and hashes that tuple.
Two texts share a bin's value only if they share these runs and their order, so the share of equal bins
falls with the edit distance and not only with the words in common.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
BIN_BITS = 6
KEPT = 2
PLACE_BITS = 24  # the low bits of a long hold a run's place, the high bits its hash
PLACE = (1 << PLACE_BITS) - 1


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def packed(digest: Column, place: Column) -> Column:
    return digest.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("long"))


def numbered(runs: Column) -> Column:
    """Sorted runs with their hash replaced by one of the hash and the number of the occurrence."""
    digest = lambda x: F.shiftright(x, PLACE_BITS)
    renamed = lambda x, nth: packed(F.xxhash64(digest(x), nth), x.bitwiseAND(F.lit(PLACE)))
    starts = F.filter(F.transform(runs, lambda x, i: F.when((i == 0) | (digest(F.get(runs, i - 1)) != digest(x)), i)), lambda i: i.isNotNull())

    def occurrences(first: Column) -> Column:
        end = lambda i: F.coalesce(F.get(first, i + 1), F.size(runs))
        return F.flatten(F.transform(first, lambda s, i: F.transform(F.slice(runs, s + 1, end(i) - s), renamed)))

    return bound(starts, lambda first: F.when(F.size(first) == F.size(runs), F.transform(runs, lambda x: renamed(x, F.lit(0)))).otherwise(occurrences(first)))


def order_minhash(text: Column, words: int = WORDS) -> Column:
    """A text's fingerprint: ``-``-joined hexadecimal numbers, of which the first two digits are the bin.

    Words are what stands between white space. A text of fewer words than a run has counts as one run; one
    without words, or null, has an empty fingerprint. Equal texts have equal fingerprints.
    """
    hashes = F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    of_bin = lambda x: F.shiftright(x, 64 - BIN_BITS)
    place = lambda x: x.bitwiseAND(F.lit(PLACE))

    def runs(h: Column) -> Column:
        firsts = F.slice(h, 1, F.greatest(F.size(h) - words + 1, F.lit(1)))
        return F.sort_array(F.transform(firsts, lambda x, i: packed(F.xxhash64(x, *(F.get(h, i + j) for j in range(1, words))), F.least(i, F.lit(PLACE)))))

    def smallest(r: Column) -> Column:
        return F.filter(r, lambda x, i: (i < KEPT) | (of_bin(F.get(r, i - KEPT)) != of_bin(x)))

    def sketch(m: Column) -> Column:
        def value(x: Column, i: Column) -> Column:
            others = [F.when(of_bin(F.get(m, i + j)) == of_bin(x), F.get(m, i + j)) for j in range(1, KEPT)]
            in_order = F.array_sort(F.filter(F.array(*(F.struct(place(y).alias("at"), F.shiftright(y, PLACE_BITS).alias("run")) for y in (x, *others))), lambda y: y["at"].isNotNull()))
            digest = F.xxhash64(F.transform(in_order, lambda y: y["run"])).bitwiseAND(F.lit(0xFFFFFFFF))
            number = F.shiftleft(of_bin(x) + F.lit(3 << (BIN_BITS - 1)), 32).bitwiseOR(digest)
            return F.when((i == 0) | (of_bin(F.get(m, i - 1)) != of_bin(x)), F.lower(F.hex(number)))

        return F.array_join(F.filter(F.transform(m, value), lambda v: v.isNotNull()), "-")

    steps = (runs, numbered, lambda x: F.sort_array(x), smallest, sketch)
    return reduce(lambda value, step: bound(value, step), steps, hashes)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bins among those that either fingerprint uses; 1 for two empty fingerprints."""
    bins = lambda x: F.transform(F.split(x, "-"), lambda v: F.left(v, F.lit(2)))
    equal = F.size(F.array_intersect(F.split(a, "-"), F.split(b, "-")))
    either = F.size(F.array_union(bins(a), bins(b)))
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(equal / either)
