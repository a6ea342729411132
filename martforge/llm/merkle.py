"""Fingerprints of texts as trees of hashes over word groups, paragraphs and sections.

Texts are equal if their roots are, as the root is a hash of the sections' hashes, and these of their
paragraphs' hashes. Otherwise a comparison goes down into the branches that differ, to the groups of words
that were edited. Some words end a group wherever they stand, so an inserted word changes one group and
leaves those after it alone. Everything is computed with SQL functions.

A fingerprint reads ``root/section/section...``; a section is ``hash:paragraph,paragraph...``, and a
paragraph ``hash`` followed by ``.`` and the codes of its word groups, six hex digits each.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Paragraphs in a section, and words in a group on average.
SECTION, GROUP = 16, 4


def _hash(value: Column) -> Column:
    return F.lpad(F.hex(F.xxhash64(value)), 16, "0")


def _code(group: Column) -> Column:
    # The added bit keeps leading zeros.
    return F.right(F.hex(F.crc32(group.cast("binary")) + F.lit(1 << 32)), F.lit(6))


def _groups(paragraph: Column) -> Column:
    """Codes of a paragraph's word groups, one after the other; the checksum of a word tells whether it ends a group."""
    marked = F.transform(F.split(paragraph, r"\s+"), lambda word: F.when(
        F.crc32(word.cast("binary")) % GROUP == 0, F.concat(word, F.lit("\n"))).otherwise(word))
    groups = F.filter(F.split(F.array_join(marked, " "), "\n ?"), lambda group: group != "")
    return F.array_join(F.transform(groups, _code), "")


def fingerprint(text: Column) -> Column:
    """The tree of a text; null counts as empty. Equal texts have equal fingerprints."""
    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: F.struct(_hash(p).alias("hash"), _groups(p).alias("groups")))

    def section(part: Column) -> Column:
        return F.struct(_hash(F.array_join(F.transform(part, lambda p: p["hash"]), "")).alias("hash"),
                        F.array_join(F.transform(part, lambda p: F.concat_ws(".", p["hash"], p["groups"])), ",").alias("paragraphs"))

    # Each step is bound to a name by a one-element array, so that it is computed once.
    sections = F.transform(F.array(paragraphs), lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / SECTION).cast("int")), lambda i: section(F.slice(all_, i * SECTION + 1, SECTION))))
    return F.element_at(F.transform(sections, lambda all_: F.concat(
        F.sha2(F.array_join(F.transform(all_, lambda s: s["hash"]), ""), 256), F.lit("/"),
        F.array_join(F.transform(all_, lambda s: F.concat_ws(":", s["hash"], s["paragraphs"])), "/"))), 1)


def _root(tree: Column) -> Column:
    return F.substring(tree, 1, 64)


def _differing_sections(tree: Column, other: Column) -> Column:
    """The sections of a tree that the other one does not hold, as one text."""
    return F.array_join(F.array_except(F.split(F.substring(tree, 66, 2**31 - 1), "/"), F.split(F.substring(other, 66, 2**31 - 1), "/")), "/")


def _paragraphs(tree: Column) -> Column:
    """Hashes of all paragraphs of a tree, in order."""
    return F.regexp_extract_all(tree, F.lit(r"([0-9A-F]{16})\."), F.lit(1))


def word_groups(tree: Column) -> Column:
    """Distinct codes of the word groups of a fingerprint or of some of its sections."""
    leaves = F.array_join(F.regexp_extract_all(tree, F.lit(r"\.([0-9A-F]*)"), F.lit(1)), "")
    return F.array_distinct(F.regexp_extract_all(leaves, F.lit(".{6}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Share of word groups that two fingerprints have in common: 1 for equal texts, 0 for unrelated ones.

    An empty text is like no other text. Null if either fingerprint is null.
    """
    mine, other = word_groups(a), word_groups(b)
    # Only groups in sections that differ can be missing from the other text.
    missing = F.size(F.array_except(word_groups(_differing_sections(a, b)), other))
    shared = (F.size(mine) - missing) / F.greatest(F.size(mine), F.size(other), F.lit(1))
    return F.when(_root(a) == _root(b), F.lit(1.0)).when(a.isNotNull() & b.isNotNull(), shared)


def _numbers(paragraphs: Column, wanted: Column) -> Column:
    numbered = F.transform(paragraphs, lambda p, i: F.when(F.array_contains(wanted, p), i))
    return F.filter(numbered, lambda i: i.isNotNull())


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Numbers, from 0, of the paragraphs of ``after`` that ``before`` does not hold.

    With the arguments exchanged, these are the deleted paragraphs and those that an edit replaced.
    """
    new = F.array_except(_paragraphs(_differing_sections(after, before)), _paragraphs(before))
    return F.when(_root(before) == _root(after), F.array().cast("array<int>")).otherwise(_numbers(_paragraphs(after), new))


def moved_paragraphs(before: Column, after: Column) -> Column:
    """Numbers, from 0, of the paragraphs of ``after`` that stood between two other neighbours in ``before``.

    Neighbours are counted among the paragraphs that both texts hold, so edits nearby do not matter. Of a
    paragraph that a text repeats, the first one counts.
    """
    mine, other = _paragraphs(after), _paragraphs(before)
    common, earlier = F.array_intersect(mine, other), F.array_intersect(other, mine)

    def with_neighbour(paragraphs: Column, step: int) -> Column:
        # A border stands at either end, so that each paragraph has two neighbours.
        framed = F.concat(F.array(F.lit("")), paragraphs, F.array(F.lit("")))
        return F.zip_with(paragraphs, F.slice(framed, 2 + step, F.size(paragraphs)), lambda p, n: F.concat(p, n))

    def changed(step: int) -> Column:
        return F.transform(F.array_except(with_neighbour(common, step), with_neighbour(earlier, step)), lambda pair: F.left(pair, F.lit(16)))

    return F.when(_root(before) == _root(after), F.array().cast("array<int>")).otherwise(
        _numbers(mine, F.array_intersect(changed(-1), changed(1))))
