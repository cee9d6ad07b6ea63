"""I-Match document fingerprints.

A lexicon holds the terms whose inverse document frequency lies in a chosen band: neither so common
that they say nothing, nor so rare that one typing error changes them.  Several random subsets of the
lexicon are drawn.  A text's fingerprint has, for each subset, one hash of the sorted distinct terms
that the text has from it.  Copies agree in all of them; texts that share most terms agree in many.

Subsets come in several densities.  The dense ones together hold the whole lexicon, so a text with any
term from it has terms in a subset, however short it is.  Of the sparse ones a long text has only a few
terms each, so that some of them stay the same when parts of the text change.

A term is a lower-cased run of letters and digits and is handled by its 64-bit hash.  Everything is
made of built-in functions.  The lexicon can't outgrow the driver: a term in it occurs in at least
the share ``min_share`` of all documents, so there are at most (distinct terms of a mean document) /
``min_share`` of them, however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Band of the share of documents that hold a term; ln(1 / share) is its inverse document frequency.
MIN_SHARE, MAX_SHARE = 0.01, 0.1
#: At each density the lexicon is dealt at random into so many parts, of which the first so many are subsets.
#: All parts of the first density are.
DENSITIES = ((32, 32), (128, 16), (512, 16))
SUBSETS = sum(taken for _, taken in DENSITIES)


def terms(text: Column) -> Column:
    """Hashes of the distinct terms of a text."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _part(term: Column, density: int) -> Column:
    """The part that a term is dealt to; each density goes by bits of its own of the term's hash."""
    return F.shiftrightunsigned(term, 16 * density).bitwiseAND(F.lit(DENSITIES[density][0] - 1))


def lexicon(texts: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> list[int]:
    """The terms of the band, for ``texts`` (text); document frequencies are counted over all texts."""
    n = texts.count()
    counts = texts.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    return sorted(r.term for r in counts.where(F.col("count").between(min_share * n, max_share * n)).select("term").collect())


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, lexicon_terms: list[int]) -> Column:
    """The fingerprint of a text as an array of 32-bit hashes.

    The first is taken over all distinct terms and tells texts apart that have none from the lexicon.
    The others belong to one subset each and are null where the text has no term from it.  A missing
    text counts as an empty one.
    """

    def one(chosen: Column, density: int, part: int) -> Column:
        return _let(F.filter(chosen, lambda t: _part(t, density) == part), lambda own: F.when(F.size(own) > 0, F.hash(own)))

    def at(chosen: Column, density: int) -> Column:
        parts, taken = DENSITIES[density]
        drawn = chosen if taken == parts else F.filter(chosen, lambda t: _part(t, density) < taken)
        return _let(drawn, lambda own: F.array(*[one(own, density, k) for k in range(taken)]))

    return _let(
        F.array_sort(terms(F.coalesce(text, F.lit("")))),
        lambda all_terms: _let(
            F.filter(all_terms, lambda t: t.isin(lexicon_terms)),
            lambda chosen: F.concat(F.array(F.hash(all_terms)), *[at(chosen, k) for k in range(len(DENSITIES))]),
        ),
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of the subsets of which either text has terms in which both have the same, 0 to 1.

    1 for texts of the same terms, and 0 for other texts if neither has a term from the lexicon.
    """
    agree = F.zip_with(F.slice(a, 2, SUBSETS), F.slice(b, 2, SUBSETS), lambda x, y: F.when(x.isNotNull() | y.isNotNull(), x.eqNullSafe(y)))
    same = _let(F.array_compact(agree), lambda x: F.coalesce(F.try_divide(F.size(F.filter(x, lambda y: y)), F.size(x)), F.lit(0.0)))
    return F.when(a[0] == b[0], 1.0).otherwise(same)


def as_text(print_: Column) -> Column:
    """The fingerprint in hexadecimal digits, eight for each hash; a missing one shows as dashes."""
    return F.array_join(F.transform(print_, lambda x: F.coalesce(F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"), F.lit("-" * 8))), "")
