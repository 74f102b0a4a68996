"""Word runs, conversation repair and licence scans against brute-force versions on small made-up rows."""

import random
import re
from functools import lru_cache

from pyspark.sql import functions as F

from carelake.llm.license_scan import license_summary, scan_licenses
from carelake.llm.licenses import NAMES
from carelake.llm.turn_repair import repair_conversations, repair_digests
from carelake.llm.word_runs import collapse_runs, run_digests

WORD = "[^\x20\x09-\x0d]+"


def every_run(words):
    """Compare all words at every distance, then look for smaller periods one by one."""
    runs = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                stretch = words[start:i + q]
                smaller = any(stretch[:-r] == stretch[r:] for r in range(1, q))
                if i > start and len(stretch) >= max(6, 4 * q) and not smaller:
                    runs.append((start, len(stretch), q))
                start = i + 1
    return sorted(runs)


def repetitive(rng):
    words = []
    for _ in range(rng.randrange(1, 7)):
        part = rng.choices("abc", k=rng.choice((1, 1, 2, 3, 5, 9, 17)))
        words += (part * 10)[:int(len(part) * rng.choice((1, 3.9, 4, 4.5, 7, 10)))] + rng.choices("defé", k=rng.randrange(3))
    return rng.choice((" ", "\n", " \t ")).join(words)


def test_runs_match_comparison_at_every_distance(docs):
    rng = random.Random(5)
    rows = [(i, repetitive(rng)) for i in range(120)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "x " * 5), (204, "x " * 3000), (205, "A a " * 9), (None, "y " * 6), rows[0]]
    table = docs(rows).withColumns({"id": F.lit(1), "runs": F.lit(2), "collapsed": F.lit("")})
    found = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"])
             for r in collapse_runs(table.repartition(3)).collect()]
    want = []
    for i, text in rows:
        words = re.findall(WORD, text or "")
        runs = every_run(words)
        cut = {w for s, n, q in runs for w in range(s + q, s + n)}
        want.append((i, len(words), runs, " ".join(w for j, w in enumerate(words) if j not in cut)))
    assert sorted(found, key=str) == sorted(want, key=str)


def test_run_digests_pick_the_most_repeated(docs):
    got = run_digests(docs([(1, "a b a b a b a b z c c c c c c c"), (2, "no runs")])).orderBy("doc_id").collect()
    assert tuple(got[0])[:6] == (1, 2, 9, 7, 1, 7000)
    assert tuple(got[1])[:6] == (2, 0, None, None, None, None)
    assert collapse_runs(docs([], "doc_id bigint, text string")).count() == 0


def cheapest(roles, truncated, doomed):
    """The cheapest and first list of edits, by trying every edit from every state."""
    follow = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @lru_cache(None)
    def best(i, last, inserted):
        options = [(0, "")] if i == len(roles) and last in ("", "a") else []

        def add(cost, edit, *state):
            rest = best(*state)
            if rest:
                options.append((cost + rest[0], edit + rest[1]))

        if i < len(roles):
            add(2, "D", i + 1, last, 0)
            for role in "sua" if not doomed[i] else "":
                if (last, role) in follow and role == roles[i]:
                    add(5 * truncated[i], "K", i + 1, role, 0)
                elif (last, role) in follow and role != "s":
                    add(1 + 5 * truncated[i], "R", i + 1, role, 0)
        for role in "ua" if inserted < 3 else "":
            if (last, role) in follow:
                add(5, "I", i, role, inserted + 1)
        return min(options, default=None)

    return best(0, "", 0)


def test_repair_matches_trying_every_edit(spark):
    rng = random.Random(8)
    rows, want = [], {}
    for conversation in range(400):
        roles = ["system"] * (rng.random() < 0.4) + ["user", "assistant"] * rng.randrange(5)
        for _ in range(rng.randrange(4)):
            roles.insert(rng.randrange(len(roles) + 1), rng.choice(("user", "assistant", "system", "tool")))
            roles.pop(rng.randrange(len(roles)))
        texts = [rng.choice(("Yes.", "No!", "Why? ", "cut off", "", " \n", *"abcdefgh")) for _ in roles]
        rows += [(conversation, 2 * turn, *message) for turn, message in enumerate(zip(roles, texts))]
        seen, doomed, truncated = set(), [], []
        for role, text in zip(roles, texts):
            doomed.append(not text.strip() or (role, text) in seen)
            truncated.append(not doomed[-1] and text.strip()[-1] not in ".!?")
            seen.add((role, text))
        want[conversation] = (*cheapest([r[0] for r in roles], truncated, doomed), max(0, len(roles) - 1), sum(truncated))
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    ids = spark.range(400).withColumnRenamed("id", "conv_id")
    got = repair_conversations(messages.withColumn("id", F.lit(0)).repartition(5), ids).collect()
    assert {r["conv_id"]: (r["cost"], r["audit"], r["gaps"], r["truncated"]) for r in got} == want
    for r in got:
        assert re.fullmatch("(s?(ua)+)?", "".join(turn["role"][0] for turn in r["repaired"]))


def test_repair_of_odd_messages(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    messages = spark.createDataFrame([
        (None, None, None, None), (None, 3, "user", "Hi."),  # no id, no turn, no role, no text
        (1, 5, "assistant", "Sure."), (1, 4, "user", "Help!"), (1, 4, "user", "Help!")], schema)
    got = {r["conv_id"]: tuple(r)[1:8] for r in repair_digests(messages).collect()}
    assert got == {None: (0, 1, 0, 0, 1, 4, "DD"), 1: (0, 0, 1, 0, 1, 2, "KDK")}
    assert repair_digests(spark.createDataFrame([], schema)).count() == 0


def test_long_conversation_is_repaired_at_the_cost_of_its_faults(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(1200) if i not in (300, 700, 701, 900)]
    got = repair_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).first()
    assert (got["gaps"], got["cost"], len(got["audit"])) == (4, 4, 1196)


def test_license_names_match_search_at_every_word(docs):
    rng = random.Random(9)
    vocabulary = ["mit", "MIT", "License", "apache", "general", "public", "gnu", "x"]
    rows = [(i, rng.choice((" ", ", ", "-")).join(rng.choices(vocabulary, k=rng.randrange(60)))) for i in range(150)]
    rows += [(500, None), (501, ""), (502, "é"), (None, "MIT License"), rows[3]]
    found = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["names"]])
             for r in scan_licenses(docs(rows).withColumn("id", F.lit(1)).repartition(3)).collect()]
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(name.label, at) for at in range(len(words)) for name in NAMES
                  if words[at:at + len(name.notice.split())] == name.notice.split()]
        want.append((i, len(words), places))
    assert sorted(found, key=str) == sorted(want, key=str)


def test_notices_need_all_key_phrases_near_each_other(docs):
    whole = ("/* Permission is hereby granted, free of charge, to any person obtaining\n * a copy of this software, "
             "to deal in the Software without restriction */")
    half = "to deal in the software without restriction"
    far = f"permission is hereby granted, free of charge, to any person obtaining a copy {'word ' * 500} {half}"
    got = license_summary(docs([(1, whole), (2, half), (3, far), (4, "Licensed under CC BY-NC 4.0."), (5, "plain")]))
    assert [tuple(r)[2:] for r in got.orderBy("doc_id").collect()] == [
        (0, None, None, "", "mit", 1.0), (0, None, None, "", "", 0.5), (0, None, None, "", "", 0.5),
        (0, None, None, "", "cc-by-nc", 1.0), (0, None, None, "", "", 0.0)]
    assert license_summary(docs([], "doc_id bigint, text string")).count() == 0
