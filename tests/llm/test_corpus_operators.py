"""Rules, mixing, near duplicates, packing and classifiers against brute force, and the whole pipeline."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import mixing, near_duplicates, packing, quality, rules, toxicity

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(n: int, seed: int = 1) -> list[tuple]:
    """Random texts with copies, small edits, repeated rows, nulls and a source that holds most rows."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 120))) for _ in range(n // 2)]
    for _ in range(n - len(texts)):
        text = draw.choice(texts).split(" ")
        for _ in range(draw.randint(0, 3)):
            text[draw.randrange(len(text))] = draw.choice(words)
        texts.append(" ".join(text))
    rows = [(i, t, "en", draw.choice(["a", "a", "a", "b", "c", None]), len(t)) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, None, None, None, None), (n, "", "", "", 0), (n + 1, "a b", None, "b", 3)]


def test_measurements_equal_brute_force(spark):
    texts = ["", None, " \n ", "a b c d e a b c d e", "a a a a a a a", "x # y\nx # y\n\nZ|Q\t<", "é\u00a0b \U0001f600 c", "\n".join(["one two three"] * 9)]
    texts += [r[1] for r in made_up(40)] + ["p q r s t " * 700]
    rows = rules.quality_ledger(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, n_words int"))
    for row in rows.collect():
        text = texts[row.doc_id] or ""
        words, covered = WORD.findall(text), set()
        windows = defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i : i + 5])].append(i)
        for at in windows.values():
            covered.update(i + k for i in at for k in range(5) if len(at) > 1)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == expected
        assert not (row.base_failed and row.kept)


def test_windows_are_compared_by_all_bits_of_their_hashes(spark, monkeypatch):
    # hashes that differ in their highest bits only
    monkeypatch.setattr(rules.F, "xxhash64", lambda word, *_: F.shiftleft(word.cast("bigint"), 60))
    docs = spark.createDataFrame([("0 1 2 3 4 5 6 7 8 9 0 1 2 3 4",)], "text string")
    assert rules.measure(docs).first().n_repeat_words == 10


def test_ablations_count_what_a_rule_rejects(spark):
    ledger = rules.judge(rules.measure(spark.createDataFrame([("a",), ("a b",), ("x " * 30,)], "text string")))
    found = {r.rule: (r.rejected, r.rejected_alone) for r in rules.ablations(ledger, "base-1").collect()}
    assert found == {"few_words": (2, 2), "repeated_words": (1, 1)}


def test_permutation(spark):
    for n in (1, 2, 3, 10, 97, 1000):
        found = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), 5).alias("x")).collect()
        assert sorted(r.x for r in found) == list(range(n))


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame(made_up(600), DOCS)
    found = mixing.mix_documents(docs.drop("n_chars")).collect()
    assert len(found) == 604 and all(0 <= r.taken <= 3 * r["size"] for r in found)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r["size"] >= 0
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1
    for source, target in targets.items():
        assert target <= 3 * sizes[source] and abs(taken[source] - target) <= 0.02 * target + 2 * mixing.BLOCK
    again = mixing.mix_documents(docs.drop("n_chars")).collect()
    assert Counter(map(str, again)) == Counter(map(str, found))
    assert mixing.mix_documents(docs.drop("n_chars").where("false")).count() == 0


def test_mix_doesnt_depend_on_how_rows_are_split(spark):
    docs = spark.createDataFrame(made_up(400), DOCS)
    first, second = (Counter(map(tuple, mixing.mix_documents(docs.repartition(n)).collect())) for n in (2, 7))
    assert first == second


def test_targets_equal_those_of_a_plain_loop(spark):
    draw = random.Random(7)
    for _ in range(4):
        sizes = {s: draw.choice([0, 3, 50, 1000, 9000]) for s in "abcdefg"[: draw.randint(1, 7)]} | {None: 40}
        names = [*sorted(s for s in sizes if s), None]
        weights, targets, left = {s: i % 3 + 1 for i, s in enumerate(names)}, {}, sum(sizes.values())
        while left > 0:  # cap what exceeds its limit, share the rest again
            free = [s for s in names if s not in targets]
            level = left / sum(weights[s] for s in free)
            if not (over := [s for s in free if weights[s] * level > 3 * sizes[s]]):
                targets |= {s: weights[s] * level for s in free}
                break
            targets |= {s: 3 * sizes[s] for s in over}
            left = sum(sizes.values()) - sum(targets.values())
        found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size bigint")).collect()
        assert {r.source: r.target for r in found} == pytest.approx(targets)


def test_mixed_texts_meet_targets_beside_a_very_long_document(spark):
    # made up: source "a" is cut to about a third, and one document holds half of it
    long = "".join(f"w{i}{' ' if i % 7 else chr(10)}" for i in range(20_000))
    rows = [(0, long, "a")] + [(i, f" {i} b\tc  d " * 25, "abc"[i % 3]) for i in range(1, 600)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    counted, texts = mixing.mix_documents(docs).collect(), mixing.mix(docs).collect()
    words, by_source, whole = Counter(), Counter(), {r[0]: r[1] for r in rows}
    for r in texts:
        assert r.text in whole[r.doc_id]
        words[r.doc_id] += len(WORD.findall(r.text))
        by_source[r.source] += len(WORD.findall(r.text))
    assert words == Counter({r.doc_id: r.taken for r in counted if r.taken})
    for source, target in {r.source: r.target for r in counted}.items():
        assert abs(by_source[source] - target) <= 2 * mixing.BLOCK


def test_shards_hold_the_mixed_blocks(spark):
    docs = spark.createDataFrame(made_up(200), DOCS)
    sizes = mixing.measure_documents(docs)
    sources = mixing.deal_slots(mixing.source_targets(sizes))
    slots = {r.source: (r.blocks, r.slots) for r in sources.collect() if r.blocks}
    found = mixing.write_shards(mixing.draw_blocks(mixing.cut_documents(docs, sizes, sources), shard_slots=50)).collect()
    assert sorted(r.slot for r in found) == list(range(sum(n for _, n in slots.values())))
    texts = defaultdict(Counter)
    for r in found:
        words = WORD.findall(r.text)
        assert r.shard == r.slot // 50 and len(words) == sum(p.words for p in r.parts) <= mixing.BLOCK
        texts[r.source][" ".join(words)] += 1
    for source, (blocks, n) in slots.items():
        times = texts[source].values()
        assert sum(times) == n and len(times) == min(blocks, n) and max(times) - min(times) <= 1


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 200)  # several blocks per group
    rows = made_up(300) + [(1000 + i, "one text that many others share word for word and then some more " * 4 + str(i), "", "", 0) for i in range(40)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()

    def shingles(text):
        words = WORD.findall(text or "")
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    sets = [shingles(r[1]) for r in rows]
    links, root = Counter(), list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if 5 * len(a & sets[j]) >= 4 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                root[top(i)] = top(j)
    groups = defaultdict(list)
    for i, r in enumerate(rows):
        groups[top(i)].append(-1 if r[0] is None else r[0])
    got = defaultdict(list)
    for r in found:
        got[r.class_id].append(-1 if r.doc_id is None else r.doc_id)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, groups.values()))
    assert Counter((r.doc_id, r.n_links) for r in found) == Counter((r[0], links[i]) for i, r in enumerate(rows))
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.count() == len(groups) and kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_unlike_texts_with_one_id_are_not_near_duplicates(spark):
    same = "some words that both of these texts begin with and share " * 5
    texts = ["a b c d e f g", "h i j k l m n", same + "x", same + "y", same + "y"]
    docs = spark.createDataFrame([(7, t) for t in texts], "doc_id bigint, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted(Counter(r.class_id for r in found).values()) == [1, 1, 3]
    assert sorted(r.n_links for r in found) == [0, 0, 2, 2, 2] and 7 in {r.class_id for r in found}
    assert near_duplicates.drop_near_duplicates(docs).count() == 3


def fewest(lengths: list[int], capacity: int) -> int:
    """Least number of sequences, by trying all ways."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            rest = list(rooms)
            rest.remove(room)
            place(i + 1, [*rest, room - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


@given(st.lists(st.integers(1, 12), max_size=8))
def test_dominating_sequences_belong_to_an_optimum(lengths):
    counts = np.bincount(lengths, minlength=13).astype(np.int64)
    fixed = packing.reduce_by_dominance(counts, 12)
    rest = np.repeat(np.arange(13), counts).tolist()
    ordered = sorted(lengths, reverse=True)
    assert sum(times for _, times in fixed) + fewest(rest[::-1], 12) == fewest(ordered, 12)


def test_packed_sequences_have_no_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame(made_up(300) + [(5000, "long text " * 3000, "", "", 0)], DOCS)
    found = packing.pack_documents(docs, path, capacity=256).toPandas()
    assert found.groupby("doc_id", dropna=False).piece.min().eq(0).all() and found.length.between(1, 256).all()
    for _, rows in found.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum().tolist()[:-1]] and rows.length.sum() <= 256
    assert found.sequence_id.nunique() <= 1.02 * found.length.sum() / 256 + 1
    assert packing.pack_documents(docs.where("false"), path).count() == 0


def auc(score: np.ndarray, label: np.ndarray) -> float:
    good, bad = score[label == 1], score[label == 0]
    return float(((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2))


@pytest.mark.parametrize("classify, label, least", [(toxicity.classify_toxicity, "toxic", 0.9), (quality.classify_quality, "quality", 0.85)])
def test_classifiers_on_held_out_documents(spark, classify, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = classify(docs, labels)
    found = scored.join(labels, "doc_id").where(f"held_out AND {label} IS NOT NULL").toPandas()
    assert auc(found.score.to_numpy(), found[label].to_numpy()) >= least
    odd = classify(spark.createDataFrame(made_up(20), DOCS), labels.where("false"))
    assert odd.count() == 24 and odd.where("score BETWEEN 0 AND 1").count() == 24


def test_pipeline_on_odd_and_empty_tables(spark, tmp_path):
    rows = spark.createDataFrame(made_up(60), DOCS)
    for name, docs in (("odd", rows), ("empty", rows.where("false"))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        docs.selectExpr("doc_id", "0 quality", "0 toxic").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/odd").count() > 0
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
