"""Document fingerprints: a Merkle tree over paragraphs and sections.

The leaves are a text's paragraphs, cut after line breaks and sentence ends
and at most ``PARAGRAPH_CHARS`` long.  A section is a run of paragraphs that
ends after one whose digest begins with 0 or 1, so an inserted paragraph
shifts no later section.  A section's digest covers its paragraphs' digests,
and the root covers the sections'.  Equal roots mean equal texts; otherwise
the sections that differ, and the paragraphs in them, locate the edits.

A fingerprint is one string, ``<root>`` followed by ``:<section><leaves>``
for every section: 64 hex digits for the root, 16 for a section and 8 for a
leaf.  Everything here is a Spark column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.llm.corpus import whole_text

PARAGRAPH_CHARS = 80
# Every character belongs to exactly one match.
PARAGRAPHS = rf"[^\n.!?]{{1,{PARAGRAPH_CHARS}}}[\n.!?]*|[\n.!?]+"
# Runs of up to 32 leaf digests, closed by one that begins with 0 or 1.
SECTIONS = r"(?:[0-9a-f]{32}){0,31}?[01][0-9a-f]{31}|(?:[0-9a-f]{32}){1,32}"

ROOT_DIGITS, SECTION_DIGITS, LEAF_DIGITS = 64, 16, 8


def paragraphs(text: Column) -> Column:
    """The text's paragraphs in order; joined, they give the text again."""
    return F.regexp_extract_all(whole_text(text), F.lit(PARAGRAPHS), F.lit(0))


def fingerprint(text: Column) -> Column:
    """The tree of a text as one string.  NULL counts as the empty text, whose
    fingerprint is a root without sections."""
    leaves = F.array_join(F.transform(paragraphs(text), F.md5), "")
    sections = F.regexp_extract_all(leaves, F.lit(SECTIONS), F.lit(0))

    def node(section: Column) -> Column:
        shown = F.regexp_replace(section, rf"([0-9a-f]{{{LEAF_DIGITS}}})[0-9a-f]{{{32 - LEAF_DIGITS}}}", "$1")
        return F.concat(F.lit(":"), F.left(F.sha2(section, 256), F.lit(SECTION_DIGITS)), shown)

    # The root is taken over whole section digests, not over the shown ones.
    root = F.sha2(F.array_join(F.transform(sections, lambda s: F.sha2(s, 256)), ""), 256)
    return F.concat(root, F.array_join(F.transform(sections, node), ""))


def root(tree: Column) -> Column:
    return F.left(tree, F.lit(ROOT_DIGITS))


def sections(tree: Column) -> Column:
    """Section digests with their leaves, in order."""
    return F.filter(F.split(F.substr(tree, F.lit(ROOT_DIGITS + 1)), ":"), lambda s: s != "")


def _leaves(branches: Column) -> Column:
    """The leaf digests below some sections."""
    shown = F.transform(branches, lambda s: F.substr(s, F.lit(SECTION_DIGITS + 1)))
    return F.regexp_extract_all(F.array_join(shown, ""), F.lit(f"[0-9a-f]{{{LEAF_DIGITS}}}"), F.lit(0))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Digests of ``old``'s paragraphs that ``new`` lacks.

    Only branches that differ are opened: equal roots give an empty array at
    once, and sections found in both trees are left closed.
    """
    mine, theirs = sections(old), sections(new)
    opened = F.array_except(_leaves(F.array_except(mine, theirs)), _leaves(theirs))
    return F.when(root(old) == root(new), F.array().cast("array<string>")).otherwise(opened)


def likeness(a: Column, b: Column) -> Column:
    """Share of the paragraphs that two texts have in common, from 0 to 1.

    1 for equal texts, also for two empty ones; 0 if just one is empty.
    Distinct paragraphs count once.
    """
    mine, theirs = F.array_distinct(_leaves(sections(a))), F.array_distinct(_leaves(sections(b)))
    shared = F.size(F.array_intersect(mine, theirs)) * 2.0
    overlap = F.coalesce(F.try_divide(shared, F.size(mine) + F.size(theirs)), F.lit(0.0))
    return F.when(root(a) == root(b), 1.0).otherwise(overlap)
