"""Conversation repair against a search through all edits. All turns are made up for these tests."""
import random
import re
from functools import lru_cache
from hashlib import sha256

from snapfeed.llm import conversations as C
from snapfeed.llm.queries import repair_digests

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def cheapest(letters):
    """The least (cost, edits) by trying every edit, as whole strings."""
    @lru_cache(None)
    def rest(i, state, inserted):
        found = [(0, "")] if i == len(letters) and state in (C.START, C.ASSISTANT) else []
        if inserted < 3:
            found.append((2, "I", i, C.STEP[state], inserted + 1))
        if i < len(letters):
            found.append((3, "D", i + 1, state, 0))
            if letters[i] != "x":
                late = int(letters[i].isupper())
                found.append((2 + late, "R", i + 1, C.STEP[state], 0))
                if letters[i].lower() in C.AFTER[state]:
                    found.append((late, "K", i + 1, C.AFTER[state][letters[i].lower()], 0))
        whole = []
        for f in found:
            tail = rest(*f[2:]) if len(f) > 2 else (0, "")
            if tail:
                whole.append((f[0] + tail[0], f[1] + tail[1]))
        return min(whole, default=None)
    return rest(0, C.START, 0)


def test_repairs_are_the_cheapest_and_first():
    rng = random.Random(1)
    words = {"".join(rng.choices("suaoSUAOx", k=rng.randint(0, 9))) for _ in range(1500)}
    for signature, cost, audit in C.best_repairs(sorted(w[::-1] for w in words)):
        assert (cost, audit) == cheapest(signature)


def plain_report(rows):
    """The report of one conversation's (turn, role, text), in order."""
    seen, letters, count = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                 else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            count[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    turns = [t for t, *_ in rows if t is not None]
    roles = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, count["blank"], count["duplicate"], count["truncated"], illegal, *cheapest(letters)


def test_conversations_equal_plain_python(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(150):
        for turn in rng.sample(range(12), rng.randint(1, 8)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""])
            text = rng.choice(["Hello.", "Hello.", "Why?\n", "cut off", " \t", "", " ", f"Answer {turn}!"])
            rows.append((conv, turn if rng.random() < 0.95 else None, role, text, "own"))
    rows += [(150, 0, "user", "Hello.", "own")] * 3 + [(151, None, None, None, "own"), (None, 1, "user", "Lost.", "own")]
    turns = spark.createDataFrame(rows, SCHEMA)
    report, fixed = C.repair_conversations(turns)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    texts = {}
    for r in fixed.orderBy("place").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = {r.conv_id: r for r in repair_digests(turns, turns.union(
        spark.createDataFrame([(999, 0, "user", "x", "own")], SCHEMA))).collect()}
    assert len(got) == 153 and set(digests) == set(got) | {999}
    for conv in got:
        own = [(t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x, _ in rows if c == conv]
        if len({t for t, *_ in own}) == len(own) or conv == 150:  # else the order of equal turns is the library's own
            own.sort(key=lambda r: (r[0] is not None, r[0] or 0))
            assert got[conv] == plain_report(own)
        said = texts.get(conv, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in said))
        assert digests[conv].repaired_sha256 == sha256("\n".join(f"{r}:{x}" for r, x in said).encode()).hexdigest()
    assert digests[999].audit == "" and digests[999].cost == 0 == digests[999].gaps


def test_no_conversations(spark):
    report, fixed = C.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == fixed.count() == 0
