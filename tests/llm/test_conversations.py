"""Conversation repair against a plain search over all edits; the chats are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from barflow.llm import conversations as C

SCHEMA = "conv_id bigint, turn bigint, role string, text string, extra string"


def _cheapest(rows):
    """(cost, edits, repaired lines) by dynamic programming over whole candidate strings."""
    best = {"": (0, "", ())}

    def better(found, key, value):
        if key not in found or value < found[key]:
            found[key] = value

    def insertions(found):
        for _ in range(3):
            for roles, (cost, edits, lines) in list(found.items()):
                for role in ("user", "assistant"):
                    better(found, roles + role[0], (cost + 5, edits + "I", (*lines, f"{role}:")))
            short(found)

    def short(found):
        # Only the last role counts for what may follow; a system row must be the first.
        kept = {}
        for roles, value in found.items():
            if re.fullmatch(r"s?(ua)*u?", roles):
                better(kept, roles[-1:], value)
        found.clear()
        found.update({{"": "", "s": "s", "u": "u", "a": "ua"}[k]: v for k, v in kept.items()})

    for role, text, fault in rows:
        insertions(best)
        after = {}
        for roles, (cost, edits, lines) in best.items():
            better(after, roles, (cost + 2, edits + "D", lines))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                after_keep = roles + (role[:1] or "?")
                better(after, after_keep, (cost + extra, edits + "K", (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    better(after, roles + new[0], (cost + extra + 1, edits + "R", (*lines, f"{new}:{text}")))
        short(after)
        best = after
    insertions(best)
    return min(v for k, v in best.items() if k in ("", "ua"))


def _expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, judged = set(), []
    for _, role, text in rows:
        fault = None
        if not re.search(r"[^\x20\x09-\x0D]", text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    cost, edits, lines = _cheapest(judged)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    faults = [sum(f == n for _, _, f in judged) for n in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    return (gaps, *faults, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _chats():
    rng = random.Random(11)
    texts = ["Hello.", "What now?", "cut off", " \n", "", None, "Done!  ", "One. Two", "Ok."]
    chats = {}
    for i in range(250):
        size = rng.choice([1, 2, 5, 9, 16, 17, 40])
        odd = rng.random() < 0.3
        rows = []
        for turn in range(size):
            role = ["user", "assistant"][turn % 2] if rng.random() < 0.8 else rng.choice(["system", "user", "assistant", "tool", None, ""])
            text = rng.choice(texts) if odd else f"Text {rng.randint(0, 99)}" + rng.choice(["."] * 9 + [""])
            rows.append((None if rng.random() < 0.03 else turn + rng.choice([0, 0, 0, 1]), role, text))
        chats[i] = rows
    return chats


def test_repairs_equal_a_plain_search(spark):
    chats = _chats()
    df = spark.createDataFrame([(i, *row, "x") for i, rows in chats.items() for row in rows], SCHEMA).repartition(4)
    found = {r.conv_id: tuple(r)[1:] for r in C.repair_report(C.repaired(df)).collect()}
    for i, rows in chats.items():
        assert found[i] == _expected(rows), rows
    assert len(found) == len(chats)


def test_a_long_conversation_and_an_empty_table(spark):
    rows = [(None, t, ["user", "assistant"][t % 2], f"Text {t}.", "x") for t in range(30001)]
    found = C.repaired(spark.createDataFrame(rows, SCHEMA))
    report = C.repair_report(found).collect()
    assert [(r.conv_id, r.cost, r.audit) for r in report] == [(None, 2, "K" * 30000 + "D")]
    assert found.where("edit != 'D'").count() == 30000
    nothing = spark.createDataFrame([], SCHEMA)
    assert C.repair_report(C.repaired(nothing)).collect() == []
