"""Merkle-tree fingerprints of documents.

A text is cut into paragraphs at line feeds. Each paragraph is a leaf with the
SHA-256 of its text. A section is a run of paragraphs that ends after a leaf
whose hash ends in ``0``, so an insertion moves the borders near it only. A
section's node hashes its leaves, and the root hashes the section nodes. Equal
roots mean equal texts; where roots differ, differing sections and then
differing leaves locate the edit. Hashes of each word with the one behind it
(``pieces``) measure how much is left in common; a word put in, changed or taken
out touches only the pieces that hold it or meet there.

All of it is column expressions on one row, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word with the white space that follows; the words of a paragraph leave out no character.
WORD = r"\S+\s*|\s+"


def _sha(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def merkle_tree(text: Column) -> Column:
    """Struct of the paragraph hashes and the distinct piece hashes of a text.

    Null counts as the empty text, which has one empty paragraph and no pieces.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    words = F.transform(lines, lambda p: F.regexp_extract_all(p, F.lit(WORD), F.lit(0)))
    # the last word of a paragraph is paired with null
    pairs = F.transform(words, lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)))
    return F.struct(
        F.transform(lines, _sha).alias("paragraphs"),
        F.array_distinct(F.flatten(pairs)).alias("pieces"),
    )


def section_nodes(paragraphs: Column) -> Column:
    """Hashes of the sections that a document's paragraph hashes form."""
    return F.transform(F.split(F.array_join(paragraphs, ","), "(?<=0),"), _sha)


def root(sections: Column) -> Column:
    """Hash over a document's section nodes: its fingerprint."""
    return _sha(F.array_join(sections, ","))


def likeness(a: Column, b: Column, root_a: Column, root_b: Column) -> Column:
    """0 to 1: the part of two trees' pieces that both have; 1 for equal roots, 0 when only one text is empty."""
    both = F.size(F.array_intersect(a, b))
    return F.when(root_a == root_b, F.lit(1.0)).otherwise(
        F.coalesce(both / F.nullif(F.size(a) + F.size(b) - both, F.lit(0)), F.lit(0.0))
    )


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Positions, from 0, at which two documents' paragraphs differ."""
    longest = F.greatest(F.size(a), F.size(b))
    return F.filter(F.sequence(F.lit(0), longest - 1), lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i)))
