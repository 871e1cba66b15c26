"""Conversation repair against a plain search over whole edit lists; all turns are made up for the test."""

import hashlib
import random

from eventide.llm import turn_repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\x0b\x0c\r"


def inserted(best):
    """Adds to ``best`` whatever inserted turns reach more cheaply."""
    waiting = list(best)
    while waiting:
        state = waiting.pop()
        cost, edits, turns = best[state]
        for role in set(NEXT[state]) - {"s"}:
            new = (cost + 3, edits + "I", [*turns, NAMES[role] + ":"])
            if role not in best or new[:2] < best[role][:2]:
                best[role] = new
                waiting.append(role)
    return best


def plain_repair(rows):
    """What :func:`turn_repair.repair_conversations` returns for one conversation."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    best, seen, faults = {"": (0, "", [])}, set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        fault = ("blank" if not text.strip(WHITE) else "duplicate" if (role, text) in seen
                 else None if text.rstrip(WHITE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        options = []
        for state, (cost, edits, turns) in inserted(best).items():
            options.append((cost + 4, edits + "D", turns, state))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                options += [(cost + extra, edits + "K", [*turns, f"{role}:{text}"], s) for s in NEXT[state] if s == role[0]]
                options += [(cost + extra + 3, edits + "R", [*turns, f"{NAMES[s]}:{text}"], s) for s in NEXT[state] if s in NAMES]
        best = {}
        for *path, state in options:
            if state not in best or tuple(path[:2]) < best[state][:2]:
                best[state] = tuple(path)
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits, turns = min((p for s, p in inserted(best).items() if s in ("", "a")), key=lambda p: p[:2])
    return gaps, *faults.values(), illegal, cost, edits, hashlib.sha256("\n".join(turns).encode()).hexdigest()


def repaired(spark, conversations, ids=None):
    rows = [(c, *turn, "x") for c, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    return {r[0]: tuple(r[1:]) for r in turn_repair.repair_conversations(turns, ids).collect()}


def test_random_conversations_match_plain_search(spark):
    pick = random.Random(11)
    texts = ["Yes.", "No!", "cut off", "", None, "  \n", "Why? ", "Other."]
    conversations = {c: [(pick.choice([None, *range(12)]), pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                          pick.choice(texts)) for _ in range(pick.randrange(1, 14))] for c in range(300)}
    # One role only, so that both ways to alternate stay open to the end.
    conversations[900] = [(i, "user", f"Text {i}.") for i in range(1_001)]
    conversations[901] = [(i, ["user", "assistant"][i % 2], f"Text {i}.") for i in range(700)]
    found = repaired(spark, conversations)
    assert found == {c: plain_repair(rows) for c, rows in conversations.items()}


def test_conversations_without_turns(spark):
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    found = repaired(spark, {1: [(0, "user", "Hello."), (1, "assistant", "Hello!")]}, ids)
    assert found[2] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found[1][:7] == (0, 0, 0, 0, 0, 0, "KK") and len(found) == 2


def test_no_rows(spark):
    assert repaired(spark, {}) == {}
