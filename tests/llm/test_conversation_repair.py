"""Conversation repair against a search through all possible edits. All turns are made up for the test."""

import random
import re
from collections import defaultdict
from hashlib import sha256

from edgewise.llm.conversation_repair import Repair, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, edit string, place int"
SOUND = re.compile(r"(s?(ua)+)?")


def brute_force(turns):
    """Faults, cost, edits and repaired lines, trying every edit of every turn and up to three inserts in every place."""
    seen, faults = set(), []
    for role, text in turns:
        last = (text or "").strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    best = (3 * len(turns), "D" * len(turns), [])

    def go(i, cost, edits, lines, inserted):
        nonlocal best
        if (cost, edits) > best[:2]:
            return
        if i == len(turns) and SOUND.fullmatch("".join(line[:1] or " " for line, _ in lines)):
            best = min(best, (cost, edits, lines))
        if i < len(turns):
            (role, text), fault = turns[i], faults[i]
            go(i + 1, cost + 3, edits + "D", lines, 0)
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                go(i + 1, more, edits + "K", [*lines, (role or "", text)], 0)
                for other in ("user", "assistant"):
                    go(i + 1, more + 2, edits + "R", [*lines, (other, text)], 0)
        if inserted < 3:
            for role in ("user", "assistant"):
                go(i, cost + 2, edits + "I", [*lines, (role, "")], inserted + 1)

    go(0, 0, "", [], 0)
    return faults, *best


def some_turns(rng, n):
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(["a.", "b!", "c?", "d.", "e.\n", "cut", " ", None])) for _ in range(n)]


def test_repairs_match_brute_force(spark):
    rng = random.Random(8)
    made = {i: some_turns(rng, rng.randint(1, 4)) for i in range(80)}
    rows = [(i, turn, role, text, "x", 1) for i, turns in made.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.conv_id: r for r in repair_report(repair_conversations(frame)).collect()}
    lines = defaultdict(list)
    for r in repair_conversations(frame).orderBy("conv_id", "place").collect():
        lines[r.conv_id] += [(r.role, r.text)] if r.edit != "D" else []
    assert got.keys() == made.keys()
    for i, turns in made.items():
        faults, cost, edits, repaired = brute_force(turns)
        assert (got[i].cost, got[i].audit, lines[i]) == (cost, edits, repaired), turns
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = "".join((role or " ")[0] for role, _ in turns)
        assert got[i].illegal == sum(initials[k:k + 2] not in ("su", "ua", "au") for k in range(len(turns) - 1)) and got[i].gaps == 0
        assert got[i].repaired_sha256 == sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()


def test_long_conversations_are_let_go_on_the_way():
    """The same edits whether turns are settled early or all at the end, in a conversation of many turns."""
    rng, repair, kept = random.Random(2), Repair(), Repair()
    turns = [(role, f"{text} {i}.") for i, (role, text) in enumerate(some_turns(rng, 3000))]
    edits, most = [], 0
    kept._settle = lambda edits: iter(())
    for i, turn in enumerate(turns):
        edits += repair.read(i, *turn)
        list(kept.read(i, *turn))
        most = max(most, len(repair.turns))
    edits += repair.end()
    del kept._settle
    assert edits == list(kept.end()) and len(edits) >= 3000 and most < 100
