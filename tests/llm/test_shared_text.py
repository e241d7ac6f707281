"""Shared lines, shared beginnings of conversations and phrases against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tillroll.llm import phrases, prefix_tree, repeated_lines

A_TO_Z = {c: c + 32 for c in range(65, 91)}


def test_lines_of_many_documents_stay_in_the_last(spark):
    draw = random.Random(5)
    common = [f"  Line {i} that Ärzte and others share\t" for i in range(6)] + ["short", "", "x" * 40]
    rows = []
    for i in range(80):
        lines = [draw.choice(common) for _ in range(draw.randint(0, 8))] + [f"a line of document {i} alone, long enough"] * 2
        draw.shuffle(lines)
        rows.append((i, "\n".join(x.upper() if draw.random() < 0.2 else x for x in lines), i))
    rows += [(90, None, 0), (91, "", 0), rows[3], (None, "\n".join(common), 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lost int")
    found = repeated_lines.drop_repeated_lines(docs, least_chars=30, least_docs=4, batches=5).collect()

    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(A_TO_Z)
    holders = defaultdict(set)
    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 30:
                holders[key(line)].add(-1 if doc is None else doc)
    expected = Counter()
    for doc, text, _ in rows:
        lines, own = (text or "").split("\n"), -1 if doc is None else doc
        kept = [x for x in lines if len(holders[key(x)]) < 4 or max(holders[key(x)]) == own]
        expected[doc, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    assert Counter(map(tuple, found)) == expected
    assert sum(r.n_dropped for r in found) > 50


def test_lines_are_found_across_merged_runs(spark):
    runs, seen = repeated_lines.LineRuns(spark, fanout=2), set()
    for batch in ({1, 2, 3}, {3, 4}, {1, 4, 5}, {9}, {9, 2, 7}):
        lines = spark.createDataFrame([(k, -k, k) for k in batch], "key bigint, key_too bigint, keeper bigint")
        new = runs.unseen(lines)
        assert {r.key for r in new.collect()} == batch - seen
        runs.add(new)
        seen |= batch
    assert sum(map(len, runs.levels)) == 2  # five runs: a merged four and one
    assert sorted(r.key for r in runs.close().collect()) == sorted(seen)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def tree_of(conversations: dict) -> set:
    """All nodes, counted one by one."""
    members, children = defaultdict(list), defaultdict(set)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(name)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return {
        (
            min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(m) if conversations[c] == node).encode()).hexdigest(),
        )
        for node, m in members.items()
    }


def test_tree_of_beginnings_equals_brute_force(spark):
    # made-up turns; a third of the conversations are equal, and one is long
    draw, conversations = random.Random(2), {}
    for i in range(300):
        turns = [(draw.choice(["user", "assistant", ""]), draw.choice(["", "yes", "no", "ü" * 5])) for _ in range(draw.randint(0, 5))]
        conversations[i * 7] = tuple(turns) if i % 3 else (("user", "hi"), ("assistant", "hello"))
    conversations[5] = (("user", "hi"),) * 400
    schema = "conv_id bigint, turns array<struct<role: string, text: string>>, depth int"
    rows = [(i, [(r or None, t or None) for r, t in turns] or None, 0) for i, turns in conversations.items()]
    found = prefix_tree.prefix_nodes(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == tree_of(conversations)
    assert prefix_tree.prefix_nodes(spark.createDataFrame([], schema)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, None), (1, 2, "a", "y"), (1, 0, "user", "hi"), (2, 1, "user", None)]
    found = prefix_tree.gather_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == {
        1: [("", ""), ("user", "hi"), ("a", "y"), ("b", "x")],
        2: [("user", "")],
    }


@given(st.lists(st.lists(st.integers(0, 6), max_size=6), max_size=60))
def test_trie_holds_its_sequences_and_no_others(sequences):
    sequences = sorted({tuple(s) for s in sequences})
    trie = prefix_tree.pack_trie(
        np.array([x for s in sequences for x in s], np.int64), np.concatenate([[0], np.cumsum([len(s) for s in sequences])]).astype(int)
    )
    nodes = {s[:k] for s in sequences for k in range(len(s) + 1)} | {()}
    places = {}
    for node in sorted(nodes, key=len):
        places[node] = int(trie.follow(np.array([places[node[:-1]]]), np.array([node[-1]]))[0]) if node else 0
    assert len(set(places.values())) == len(nodes) == (trie.check >= 0).sum()


def test_phrases_equal_brute_force(spark):
    draw = random.Random(3)
    words = ["The", "cat", "sat", "on", "mats", "é", "a", "a", "a"] + [f"w{i}" for i in range(5)]
    texts = [" ".join(draw.choices(words, k=60)).replace("w3 ", "w3, ").replace("w4 ", "w4\t\n") for _ in range(120)]
    texts += ["New York city limits. " * 7, "a " * 500, None, "", " .,!"] + ["New York city limits"] * 20
    rows = [(t, draw.choice(["en", "en", "de", None]), i) for i, t in enumerate(texts)]
    found = phrases.collocations(spark.createDataFrame(rows, "text string, lang string, n int"), least=8, top=60).collect()

    counts, n, expected = defaultdict(Counter), Counter(), []
    for text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(A_TO_Z)):
            own = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(own)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= 8}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= count[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        best = enumerate(sorted(scored)[:60], 1)
        expected += [(lang, rank, p.decode(), -a, left, right, n[lang], -score) for rank, (score, a, p, left, right) in best]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert len(expected) > 40


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
