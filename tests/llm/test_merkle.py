from __future__ import annotations

import random

from pyspark.sql import functions as F

from strata.llm.merkle import edited_paragraphs, fingerprint, likeness

BASE = "\n\n".join("\n".join(f"section {s} line {p} " + "word " * 20 for p in range(3)) for s in range(4))


def prints(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    return df.select("a", "b", likeness(F.col("a"), F.col("b")).alias("like"),
                     edited_paragraphs(F.col("a"), F.col("b")).alias("edits")).collect()


def test_equal_texts_and_only_they_have_equal_roots(spark):
    odd = ["", None, " ", "\n", "\n\n", "\n\n\n", "a\n", "a", "a\n\nb", "a\nb", "ab", "é", "x" * 5000, "x" * 5001, "😀" * 70]
    rows = prints(spark, [(t, t) for t in odd])
    assert all(r.a == r.b and r.like == 1.0 and r.edits == [] for r in rows)
    assert len({r.a[:64] for r in rows}) == len(odd) - 1  # NULL counts as empty


def test_edits_are_located_and_lower_the_likeness(spark):
    edited = BASE.replace("section 2 line 1", "SECTION 2 line 1")
    r, other = prints(spark, [(BASE, edited), (BASE, "nothing alike here at all")])
    assert [tuple(e) for e in r.edits] == [(2, 1)] and 0.8 < r.like < 1
    assert other.like == 0.0


def test_short_and_shifted_texts_keep_their_likeness(spark):
    draw = random.Random(5)
    # Made-up texts of one paragraph.
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(600)]
    short, other, long = " ".join(words[:20])[:110], " ".join(words[20:40])[:110], " ".join(words)
    signs = "".join(chr(draw.randint(0x4E00, 0x9FA5)) for _ in range(800))
    half, first, middle, unspaced, line, grown, apart = prints(spark, [
        (short, short[:55] + other[:55]), (long, "x" + long), (long, long[:1500] + "x" + long[1500:]),
        (signs, "x" + signs), (short[:30], short[:15] + other[:15]), (short[:64], "x" + short[:64]), (short, other)])
    assert 0.2 < half.like < 0.8 and 0.2 < line.like < 0.8 and grown.like > 0.2
    assert min(first.like, middle.like, unspaced.like) > 0.9
    assert apart.like == 0.0
