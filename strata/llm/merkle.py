"""Document fingerprints: a hash tree over sections, paragraphs and their pieces.

A text is cut after blank lines into sections, after line ends into paragraphs,
and every paragraph into pieces.  A piece ends where its last bytes are of a chosen
set, so behind an insertion the same pieces follow as before.  A paragraph begins
with short pieces, so that short paragraphs have several too.  A paragraph's digest
covers its text, a section's covers its paragraphs' and the root covers the
sections'.  Equal roots mean equal texts.  Where roots differ, the branches with
differing digests hold the edits, and the share of common pieces tells how much
is left.

The fingerprint is a string: the root's 64 hex digits, then per section ``|``
and 8 digits, per paragraph ``/`` and 8 digits, ``:`` and 8 digits for each piece.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: How many bytes of a paragraph are cut into short pieces.
HEAD = 256
_ENDS = "".join(rf"\x{b:02x}" for b in range(256) if b * 121 % 256 < 91)
#: Texts of at most so many bytes also have pieces about as long as a word.
TINY = 64
TINY_PIECE = rf"(?s).{{1,7}}?(?<=[{_ENDS}])|.{{1,8}}"
SHORT_PIECE = rf"(?s).{{4,31}}?(?<=[{_ENDS}]{{2}})|.{{1,32}}"
LONG_PIECE = rf"(?s).{{32,127}}?(?<=[{_ENDS}]{{3}})|.{{1,128}}"


def _short(data: Column) -> Column:
    return F.lpad(F.lower(F.hex(F.crc32(data))), 8, "0")


def _paragraph(text: Column, tiny: Column) -> Column:
    # One character for each byte, so that all scripts are cut alike.
    data = F.decode(F.encode(text, "UTF-8"), "ISO-8859-1")
    pieces = F.transform(F.concat(
        F.when(tiny, F.regexp_extract_all(data, F.lit(TINY_PIECE), F.lit(0))).otherwise(F.array().cast("array<string>")),
        F.regexp_extract_all(F.substring(data, 1, HEAD), F.lit(SHORT_PIECE), F.lit(0)),
        F.regexp_extract_all(F.substring(data, HEAD + 1, 2**31 - 1), F.lit(LONG_PIECE), F.lit(0))), _short)
    return F.struct(F.sha2(text, 256).alias("digest"), F.array_join(pieces, "").alias("pieces"))


def _section(text: Column, tiny: Column) -> Column:
    paragraphs = F.transform(F.split(text, r"(?<=\n)"), lambda p: _paragraph(p, tiny))
    return F.transform(F.array(paragraphs), lambda p: F.struct(
        F.sha2(F.array_join(p["digest"], ""), 256).alias("digest"),
        F.array_join(F.transform(p, lambda x: F.concat(
            F.lit("/"), F.substring(x["digest"], 1, 8), F.lit(":"), x["pieces"])), "").alias("body")))[0]


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    tiny = F.octet_length(text) <= TINY
    sections = F.transform(F.split(text, r"(?<=\n\n)"), lambda s: _section(s, tiny))
    # The one-element array names the sections, so that they are worked out once.
    return F.transform(F.array(sections), lambda s: F.concat(
        F.sha2(F.array_join(s["digest"], ""), 256),
        F.array_join(F.transform(s, lambda x: F.concat(
            F.lit("|"), F.substring(x["digest"], 1, 8), x["body"])), "")))[0]


def _pieces(fp: Column) -> Column:
    runs = F.regexp_extract_all(fp, F.lit(r":([0-9a-f]+)"), F.lit(1))
    return F.array_distinct(F.regexp_extract_all(F.array_join(runs, ""), F.lit(r".{8}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprinted texts are, from 0 to 1: 1 for equal roots,
    else twice the number of common distinct pieces over the number of both."""
    def shared(x: Column) -> Column:
        common = F.size(F.array_intersect(x["a"], x["b"]))
        return F.coalesce(F.try_divide(common * 2.0, F.size(x["a"]) + F.size(x["b"])), F.lit(0.0))

    pair = F.array(F.struct(_pieces(a).alias("a"), _pieces(b).alias("b")))
    return F.when(F.substring(a, 1, 64) == F.substring(b, 1, 64), F.lit(1.0)).otherwise(F.transform(pair, shared)[0])


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Where ``b`` differs from ``a``: the (section, paragraph) numbers, from 0,
    of ``b``'s paragraphs whose digest the same section of ``a`` lacks.  Sections
    with equal digests are passed over whole."""
    def sections(fp: Column) -> Column:
        return F.slice(F.split(fp, r"\|"), 2, F.size(F.split(fp, r"\|")))

    def paragraphs(section: Column) -> Column:
        return F.regexp_extract_all(F.coalesce(section, F.lit("")), F.lit(r"/([0-9a-f]{8})"), F.lit(1))

    def compare(new: Column, i: Column) -> Column:
        old = F.get(sections(a), i)
        found = F.transform(paragraphs(new), lambda p, j: F.when(
            ~F.array_contains(paragraphs(old), p), F.struct(i.alias("section"), j.alias("paragraph"))))
        nothing = F.filter(found, lambda _: F.lit(False))
        return F.when(F.substring(old, 1, 8) == F.substring(new, 1, 8), nothing).otherwise(
            F.filter(found, lambda x: x.isNotNull()))

    return F.flatten(F.transform(sections(b), compare))
