from __future__ import annotations

import functools
import hashlib
import random

from pyspark.sql import functions as F

from strata.llm import turn_repair
from strata.llm.turn_repair import Edits, audit_conversations, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string"
SPACE = " \t\n\x0b\x0c\r"
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def cheapest(turns):
    """Tries all edits of (initial, fault) turns, from the last one back."""
    @functools.cache
    def rest(i, last, inserted):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        new = "a" if last == "u" else "u"
        if inserted < 3:
            cost, edits = rest(i, new, inserted + 1)
            found.append((cost + 3, "I" + edits))
        if i < len(turns):
            initial, fault = turns[i]
            options = [("D", last, 4)]
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                options.append(("R", new, 3 + more))
                if (last, initial) in FOLLOWS:
                    options.append(("K", FOLLOWS[last, initial], more))
            for letter, after, price in options:
                cost, edits = rest(i + 1, after, 0)
                found.append((cost + price, letter + edits))
        return min(found, default=(10 ** 9, ""))

    return rest(0, "", 0)


def expected(rows):
    """What ``audit_conversations`` returns for one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        words = text.strip(SPACE)
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
        turns.append((role[:1], fault))
    cost, audit = cheapest(tuple(turns))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    lines, left, last = [], iter(rows), ""
    for letter in audit:
        _, role, text = (None, None, "") if letter == "I" else next(left)
        if letter != "D":
            if letter != "K":
                role = "assistant" if last == "u" else "user"
            lines.append(f"{role}:{text}")
            last = role[:1]
    count = lambda fault: sum(f == fault for _, f in turns)
    return (gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(conversations, turns, seed=0):
    """Random turns, most of them with something wrong."""
    rng = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No", " \n", "", None, "Well?  ", "é" * 9 + "!", "1."]
    return [(c, rng.choice([None, *range(9)]) if c % 3 == 0 else t, rng.choice(roles[:2] * 3 + roles), rng.choice(texts))
            for c in range(conversations) for t in range(rng.randint(1, turns))]


def audits(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("copy", F.lit(1)).withColumn("fault", F.lit("x"))
    return {r[0]: tuple(r[1:]) for r in audit_conversations(df.repartition(3)).collect()}


def test_audits_match_trying_all_edits(spark):
    rows = made_up(300, 9) + [(None, 0, "user", "A."), (1 << 60, None, None, None)]
    want = {c: expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert audits(spark, rows) == want


def test_long_conversations_are_written_out_in_parts(spark):
    rng = random.Random(1)
    rows = [(7, i, rng.choice(["user", "assistant"]), f"Turn {i // 2}" + rng.choice(".?,")) for i in range(200)]
    rows += [(8, i, "user", f"{i}.") for i in range(200)] + [(9, i, "tool", "x" * 100_000 + f"{i}") for i in range(5)]
    assert audits(spark, rows) == {c: expected([r[1:] for r in rows if r[0] == c]) for c in (7, 8, 9)}


def test_turns_carry_their_edits(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "So?"), (1, 3, "user", ""), (1, 4, "assistant", "Ye")]
    got = [(r.turn, r.fault, r.edit, r.new_role, r.cost) for r in repair_turns(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [(0, None, "K", "system", 0), (1, None, "K", "user", 0), (None, None, "I", "assistant", 3),
                   (2, None, "K", "user", 0), (3, "blank", "D", None, 4), (4, "truncated", "K", "assistant", 3)]
    assert audit_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_histories_compare_as_text_even_when_hashes_collide():
    rng = random.Random(2)
    for modulus in ((1 << 61) - 1, 3):
        nodes = [Edits(None)]
        taken = {}
        for _ in range(400):
            up, letter = rng.choice(nodes[-30:]), rng.choice("KRDI")
            if (up, letter) not in taken:
                taken[up, letter] = Edits(up, letter, None, modulus)
                nodes.append(taken[up, letter])
        for _ in range(2000):
            a, b = rng.choice(nodes), rng.choice(nodes)
            assert turn_repair.before(a, b) == (turn_repair.text(a) < turn_repair.text(b))
