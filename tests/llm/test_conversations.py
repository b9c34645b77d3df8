"""Repair of conversations against a plain search over whole audits."""

import random

from meterlens.llm import conversations

COLUMNS = "conv_id long, turn long, role string, text string, audit string, n int"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def brute_force(rows):
    """Counts, cost and audit of one conversation, rows in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        kept = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else "")
        seen.add((role, text))
    best = {"": (0, ""), "a": (0, ""), "s": (99, ""), "u": (99, "")}
    for step in [None, *range(len(rows) - 1, -1, -1)]:
        if step is None:
            now = dict(best)
        else:
            now = {}
            for state in NEXT:
                options = [(3 + best[state][0], "D" + best[state][1])]
                if faults[step] in ("", "truncated"):
                    extra = int(faults[step] == "truncated")
                    for to in NEXT[state]:
                        if rows[step][1][:1] == to:
                            options.append((extra + best[to][0], "K" + best[to][1]))
                        if to != "s":
                            options.append((2 + extra + best[to][0], "R" + best[to][1]))
                now[state] = min(options)
        for _ in range(4):
            for state in NEXT:
                now[state] = min([now[state], *((2 + now[to][0], "I" + now[to][1]) for to in NEXT[state] if to != "s")])
        best = now
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *best[""]


def apply(rows, audit):
    out, state, rows = [], "", iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)[1:]
        if edit != "D":
            state = role[0] if edit == "K" else NEXT[state][-1]
            out.append((edit, role if edit == "K" else {"u": "user", "a": "assistant"}[state], text))
    return out


def made_up_turns():
    # Made-up chat turns, faults included.
    draw = random.Random(7)
    chats = {}
    for conv in range(400):
        turns = sorted(draw.sample(range(30), draw.randrange(1, 14)))
        chats[conv] = [(t, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                        draw.choice(["Yes.", f"Text {t}?", f"Text {t}?", f"cut {t}", " \n", ""])) for t in turns]
    chats[1000] = [(t, "user" if t % 3 else "assistant", f"line {t % 4000}." if t % 7 else "so") for t in range(9000)]
    chats[1001] = [(None, "user", "No number."), (3, "assistant", "Fine. \n")]
    chats[1002] = [(1, "user", "Same.")] * 5
    return chats


def test_audits_and_repaired_turns_equal_brute_force(spark, scratch):
    chats = made_up_turns()
    rows = [(c, *r, "clash", 1) for c, own in chats.items() for r in own]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, COLUMNS)
    audits = scratch.materialize(conversations.audit_conversations(turns), "audits")
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {c: brute_force(own) for c, own in chats.items()}
    repaired = {}
    for r in conversations.repair_conversations(turns, audits).orderBy("conv_id", "position").collect():
        repaired.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    for conv, own in chats.items():
        assert repaired.get(conv, []) == apply(own, found[conv][-1])


def test_odd_conversations(spark, scratch):
    turns = spark.createDataFrame([(None, None, None, None, "", 0), (None, 1, "user", "Hello.", "", 0), (5, 2, None, "x" * 100_000, "", 0)], COLUMNS)
    audits = scratch.materialize(conversations.audit_conversations(turns), "audits")
    assert {r.conv_id: (r.blank, r.cost, r.audit) for r in audits.collect()} == {None: (1, 5, "DKI"), 5: (0, 3, "D")}
    assert conversations.conversation_digests(conversations.repair_conversations(turns, audits)).count() == 1
    empty = turns.limit(0)
    audits = conversations.audit_conversations(empty)
    assert audits.count() == 0 and conversations.repair_conversations(empty, audits).count() == 0
