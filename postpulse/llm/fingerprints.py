"""Fixed-size fingerprints of documents, whose likeness estimates how many word runs two texts share.

One-permutation MinHash: each run of words is hashed once. The upper bits of a
hash choose one of 256 bins, and a bin keeps its smallest hash. Empty bins copy
a bin that is not, found along a fixed random order of bins of their own, so
short texts get whole fingerprints too. Four bits of every bin are stored.
Everything is a column expression: no text leaves the row that holds it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS, BIN_BITS, DIGIT_BITS = 256, 8, 4
_REST_BITS = 64 - BIN_BITS
#: The largest hash of a bin, which stands for "empty".
_REST = (1 << _REST_BITS) - 1
_LOWEST_BITS = 0x1111111111111111
_DIGITS_PER_NUMBER = 64 // DIGIT_BITS
_PROBES = 16


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _bin(hashed: Column) -> Column:
    return F.shiftright(hashed, _REST_BITS)


def _is_empty(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(_REST)) == _REST


def _runs(text: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words; a text with fewer words is one run."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return _let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)])))


def _smallest_by_bin(hashes: Column) -> Column:
    """The smallest hash of every bin, in order of bins; the added "empty" marks make each of them appear."""
    marks = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                        lambda b: F.shiftleft(b.cast("long"), _REST_BITS).bitwiseOR(F.lit(_REST)))
    return _let(F.sort_array(F.concat(hashes, marks)), lambda ordered: F.filter(
        ordered, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(ordered, i - 1)))))


def _without_gaps(bins: Column) -> Column:
    """Every empty bin takes the first full one along its own random order of bins.

    The order starts with ``_PROBES`` random places. Where all of them are empty, as in very
    short texts, it goes on by a hash of both places.
    """
    def probe(place: Column) -> Column:
        def step(found: Column, turn: Column) -> Column:
            seen = F.get(bins, F.pmod(F.xxhash64(place, turn), F.lit(BINS)).cast("int"))
            return F.coalesce(found, F.when(~_is_empty(seen), seen))

        return F.aggregate(F.sequence(F.lit(1), F.lit(_PROBES)), F.lit(None).cast("long"), step)

    def search(place: Column) -> Column:
        full = F.filter(bins, lambda x: ~_is_empty(x))
        return F.array_min(F.transform(full, lambda x: F.struct(F.xxhash64(place, _bin(x)), x.alias("x"))))["x"]

    return F.transform(bins, lambda x, i: F.when(~_is_empty(x), x).otherwise(F.coalesce(probe(i), search(i))))


def fingerprint(text: Column, width: int = 5) -> Column:
    """The fingerprint of a text as sixteen numbers, each with sixteen digits of four bits.

    Words are cut at white space and compared as written. Missing and empty
    texts share one fingerprint, which is unlike that of any other text. Equal
    texts have equal fingerprints. A text's length is bounded by its row only.
    """
    bins = _let(_smallest_by_bin(_runs(F.coalesce(text.cast("string"), F.lit("")), width)), _without_gaps)
    # Hashed with its place, one run that fills many bins gives them independent digits.
    digits = F.transform(bins, lambda x, i: F.xxhash64(x, i).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)))
    return _let(digits, lambda d: F.transform(
        F.sequence(F.lit(1), F.lit(BINS), F.lit(_DIGITS_PER_NUMBER)),
        lambda at: F.aggregate(F.slice(d, at, _DIGITS_PER_NUMBER), F.lit(0).cast("long"),
                               lambda number, digit: F.shiftleft(number, DIGIT_BITS).bitwiseOR(digit))))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common word runs, 0 to 1, from two fingerprints.

    Unlike bins still agree in their few bits once in sixteen times; the
    estimate corrects for that. Its standard error is at most 0.035.
    """
    def unlike(a: Column, b: Column) -> Column:
        bits = a.bitwiseXOR(b)
        for shift in range(1, DIGIT_BITS):
            bits = bits.bitwiseOR(F.shiftrightunsigned(a.bitwiseXOR(b), shift))
        return F.bit_count(bits.bitwiseAND(F.lit(_LOWEST_BITS)))

    agree = 1 - F.aggregate(F.zip_with(one, other, unlike), F.lit(0), lambda total, n: total + n) / BINS
    by_chance = 1 / (1 << DIGIT_BITS)
    return F.greatest((agree - by_chance) / (1 - by_chance), F.lit(0.0))


def as_text(prints: Column) -> Column:
    """A fingerprint as 256 hexadecimal digits."""
    return F.array_join(F.transform(prints, lambda n: F.lpad(F.lower(F.hex(n)), _DIGITS_PER_NUMBER, "0")), "")
