import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lakeforge.llm import conversation_repair, sharding, spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_neighbours_and_forms_equal_all_pairs(spark):
    rng = random.Random(1)
    # Made-up words over few letters, so that runs of one letter and ties are common; some are long.
    words = {"".join(rng.choices("aaabé", k=rng.randint(1, 6))): rng.choice([1, 2, 2, 10, 50, 250]) for _ in range(400)}
    words |= {"x" * 90: 50, "x" * 91: 1, "x" * 45 + "y" + "x" * 45: 3, "𝔸b": 7, "b": 9, "字b": 7, "": 2}
    near = defaultdict(set)
    for a, b in combinations(words, 2):
        if one_edit(a, b):
            near[a].add(b)
            near[b].add(a)
    form = {w: min(s, key=lambda x: (-words[x], x)) for w, s in near.items()}
    form = {w: f for w, f in form.items() if words[f] >= 5 * words[w]}
    root = lambda w: root(form[w]) if w in form else w
    df = spark.createDataFrame([*words.items(), (None, 3)], "word string, n int").withColumn("prefix", F.lit("other"))
    got = {r.word: r for r in spelling.variant_groups(df).collect()}
    assert got.keys() == words.keys()
    assert any(form.get(f) for f in form.values())
    for w, r in got.items():
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form.get(w), root(w), words[w], len(near[w]), words.get(form.get(w)))
    assert spelling.variant_groups(df.limit(0)).count() == 0


def test_words_of_whole_texts_are_counted(spark):
    rows = [("Élan COLOUR colour's cOlOuR", "x"), (None, "x"), ("", "x"), ("word " * 50_000 + "Ending", "x"), ("colour", "x"), ("colour", "x")]
    df = spark.createDataFrame(rows, "text string, word string")
    assert {tuple(r) for r in spelling.word_counts(df).collect()} == {("colour", 5), ("ending", 1)}
    assert dict(spelling.word_counts(df, min_length=4).collect())["word"] == 50_000
    assert spelling.word_counts(df.limit(0)).count() == 0


NAMES = {"u": "user", "a": "assistant"}


def cheapest_repair(turns):
    """Try every edit turn by turn, keeping the best way to each last role: (cost, audit, turns)."""
    follows = lambda last, x: last + x in {"s", "u", "su", "ua", "au"}

    def insert(best):
        for _ in range(3):
            for last, (cost, audit, out) in list(best.items()):
                for x in filter(lambda x: follows(last, x), "ua"):
                    best[x] = min(best.get(x, (10**9,)), (cost + 2, audit + "I", [*out, (NAMES[x], "")]))
        return best

    best = insert({"": (0, "", [])})
    for role, text, fault in turns:
        found = defaultdict(list)
        for last, (cost, audit, out) in best.items():
            found[last].append((cost + 3, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                if role[:1] in {"s", "u", "a"} and follows(last, role[0]):
                    found[role[0]].append((cost + late, audit + "K", [*out, (role, text)]))
                for x in filter(lambda x: follows(last, x), "ua"):
                    found[x].append((cost + 2 + late, audit + "R", [*out, (NAMES[x], text)]))
        best = insert({last: min(ways) for last, ways in found.items()})
    return min(best[last] for last in ("", "a") if last in best)


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns: all mixtures of roles and faults, repeated and missing numbers, and one very long conversation."""
    rng, rows = random.Random(2), []
    for conv in [None, *range(300)]:
        for turn in range(rng.randint(1, 9) if conv != 7 else 3000):
            said = rng.choice(["Well.", "Well.", f"So {turn}!", f"cut {turn}", " \n", "", None, f"Ends {turn}? \t", "é…"])
            rows.append((conv, rng.choice([turn, turn, turn, turn + 3, None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), said))
    return rows


def test_repairs_equal_a_search_turn_by_turn(spark, conversations):
    df = spark.createDataFrame(conversations, "conv_id long, turn long, role string, text string").withColumn("place", F.lit(1))
    verdicts, turns = conversation_repair.repair(df)
    got, repaired = {r.conv: r for r in verdicts.collect()}, defaultdict(list)
    for r in turns.orderBy("place", "nth").collect():
        repaired[r.conv].append((r.role, r.text))
    by_conv = defaultdict(list)
    for conv, *row in conversations:
        by_conv[conv].append(row)
    assert got.keys() == by_conv.keys()
    for conv, rows in by_conv.items():
        seen, marked = set(), []
        for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or "")):
            said = (role or "", text or "")
            end = said[1].rstrip(" \t\n\x0b\f\r")[-1:]
            marked.append((*said, "blank" if not end else "duplicate" if said in seen else "" if end in ".!?" else "truncated"))
            seen.add(said)
        r, faults, numbers = got[conv], Counter(m[2] for m in marked), {t for t, *_ in rows if t is not None}
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(marked, marked[1:], strict=False)]
        assert (r.blank, r.duplicate, r.truncated) == (faults["blank"], faults["duplicate"], faults["truncated"])
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert (r.cost, r.audit, repaired[conv]) == cheapest_repair(marked)


def test_repair_of_no_conversations(spark):
    verdicts, turns = conversation_repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert verdicts.count() == 0 and conversation_repair.digests(turns).count() == 0


@pytest.mark.parametrize("n", [0, 3, 1000])
def test_shards_hold_the_same_mixture(spark, tmp_path, n):
    # One source holds half of all rows; some ids repeat, and the input has columns named like the result's.
    rows = [(i // 2 if i % 10 == 0 else i, None if i % 7 == 0 else "big" if i % 2 else f"s{i % 5}", f"text {i}", -1) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, shard int")
    sharding.write_shards(df, str(tmp_path / "shards"), 7)
    found = sharding.read_shards(spark, str(tmp_path / "shards")).collect()
    assert sorted(r.row.text for r in found) == sorted(r[2] for r in rows) and all(r.row.shard == -1 for r in found)
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in found:
        slots[r.shard].append(r.slot)
        mixture[r.row.source][r.shard] += 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(7)]
    assert max(sizes) - min(sizes) <= 1
    for source, counts in mixture.items():
        assert max(counts.values()) - min(counts[k] for k in range(7)) <= (2 if source != "big" else len(mixture))
