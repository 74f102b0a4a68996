"""Word, passage and byte matching against brute-force versions on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from carelake.llm.decontaminate import contamination
from carelake.llm.ngram_join import ngram_components
from carelake.llm.repeats import remove_repeats

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def corpus(seed=1):
    """Copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = [a + b for a in ("ka", "né", "ti", "So", "w9", "ß") for b in ("r", "lo", "mü", "x", "ta")]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, base = text(30), text(120)
    rows = [text(rng.choice((1, 4, 9, 60, 200))) for _ in range(40)]
    rows += [f"{text(20)}, {passage}. {text(25)}" for _ in range(15)]
    for _ in range(25):  # near copies, each changed in a few places
        words = base.split()
        for _ in range(rng.choice((0, 1, 2, 5))):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append(" ".join(words))
    rows += [base.upper(), base, None, "", " \n\t", "...", "a" * 300, "a" * 120, "é" * 90, "one two", "ONE  two", text(5000)]
    rng.shuffle(rows)
    return list(enumerate(rows)), passage


def test_ngram_components_match_all_pairs(docs):
    rows, _ = corpus()
    rows.append(rows[0])  # a repeated row
    sets = []
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
        sets.append((i, {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()))
    group = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets):
                if group[a] < group[b] and x and 100 * len(x & y) >= 80 * len(x | y):
                    group[b] = group[a]
                    changed = True
    smallest = defaultdict(lambda: 10**9)
    for (i, _), g in zip(sets, group):
        smallest[g] = min(smallest[g], i)
    want = Counter((i, len(x), smallest[g]) for (i, x), g in zip(sets, group))
    found = ngram_components(docs(rows).repartition(5))
    assert Counter(map(tuple, found.collect())) == want


def test_contamination_matches_window_search(docs, spark):
    rows, passage = corpus(2)
    items = [(1, passage), (20, passage.upper() + " tail"), (3, "one two"), (4, None), (5, "!?"), (6, " ".join(passage.split()[5:11]))]
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    words = lambda text: word.findall((text or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for j in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[j:j + n])].add(str(item))
    want = {}
    for i, text in rows:
        w, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for j in range(len(w) - len(window) + 1):
                if tuple(w[j:j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    found |= ids
        want[i] = (len(w), len(hit), sorted(found), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    result = contamination(docs(rows), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in result} == want
    assert any(x[3] for x in want.values()) and not all(x[3] for x in want.values())


@pytest.mark.parametrize("common_rows, descending", [(4096, False), (0, False), (0, True)])
def test_remove_repeats_matches_byte_search(docs, common_rows, descending):
    rows, _ = corpus(3)
    seen, want = set(), {}
    for i, text in rows:
        raw = (text or "").encode()
        grams = [raw[j:j + 50] for j in range(len(raw) - 49)]
        covered = bytearray(len(raw))
        for j, gram in enumerate(grams):
            if gram in seen:
                covered[j:j + 50] = b"\1" * 50
        seen.update(grams)
        want[i] = (len(raw), sum(covered), len(re.findall(b"\1+", covered)), bytes(b for b, c in zip(raw, covered) if not c))
    table = docs(rows[::-1]).coalesce(1) if descending else docs(rows).repartition(3)
    found = remove_repeats(table, common_rows=common_rows).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want


@pytest.mark.parametrize("operator", [ngram_components, remove_repeats])
def test_empty_tables_and_missing_ids(docs, operator):
    assert operator(docs([])).count() == 0
    rows = operator(docs([(None, "a b c d e f " * 10), (None, None), (1, "a b c d e f " * 10)])).collect()
    assert len(rows) == 3


def test_contamination_of_empty_tables(docs, spark):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert contamination(docs([]), nothing).count() == 0
    row = contamination(docs([(1, "some words here")]), nothing).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (3, 0, False)
