import random
import re
from collections import Counter

import pytest

from fleetring.llm import collocations as C


def counted_by_hand(rows, longest):
    counts = Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            for size in range(longest + 1):
                for i in range(len(words) - max(size, 1) + 1):
                    counts[lang or "und", " ".join(words[i : i + size])] += 1
    return counts


def scored_by_hand(counts, min_count, longest):
    found = []
    frequent = {k: a for k, a in counts.items() if a >= min_count and " " in k[1]}
    for (lang, phrase), a in frequent.items():
        inside = any(l == lang and b >= a and f" {phrase} " in f" {p} " and p != phrase for (l, p), b in frequent.items())
        if not inside:
            words, n, cuts = phrase.split(" "), counts[lang, ""], []
            for k in range(1, len(words)):
                l, r = counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]
                cuts.append((1000 * a * n // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            found.append((lang, phrase, a, l, r, n, score))
    return found


@pytest.fixture
def rows():
    """Invented texts with set phrases of several lengths, odd signs and odd rows."""
    draw = random.Random(8)
    phrases = ["Red Fox", "an old grey wolf sleeps", "ſté béc\tune", "one two three four five six seven", "red fox runs"]
    texts = []
    for _ in range(150):
        parts = [draw.choice([*phrases, *"abcdefgh"]) for _ in range(draw.randint(0, 30))]
        texts.append((draw.choice([" ", "  ", "\t"]).join(p + draw.choice(["", "", "", ".", "\n", " ,"]) for p in parts), draw.choice(["en", "de", None])))
    return [*texts, (None, "en"), ("", None), ("a" * 50, "en"), ("only once here", "fr")]


@pytest.mark.parametrize("sampled, segment", [(1, 1 << 22), (3, 200), (1000, 1 << 22)])
def test_frequent_phrases_are_all_counted(spark, rows, monkeypatch, sampled, segment):
    """Also where the sample is empty, so that every phrase is found through the border."""
    monkeypatch.setattr(C, "SAMPLED", sampled)
    monkeypatch.setattr(C, "SEGMENT", segment)
    docs = spark.createDataFrame([(i, t, l, 1) for i, (t, l) in enumerate(rows)], "doc_id long, text string, lang string, words int").repartition(3)
    phrases = C.frequent_phrases(docs, min_count=12).cache()
    want = counted_by_hand(rows, 5)
    got = [(r.lang, r.phrase, r["count"]) for r in phrases.collect()]
    assert sorted(got) == sorted((*k, a) for k, a in want.items() if a >= 12 or not k[1])
    scored = C.score_phrases(phrases)
    by_hand = scored_by_hand(want, 12, 5)
    assert len(by_hand) > 5 and sorted(map(tuple, scored.collect())) == sorted(by_hand)
    ranked = C.top_collocations(scored, 4).orderBy("lang", "rank").collect()
    expected = []
    for lang in sorted({f[0] for f in by_hand}):
        own = sorted((f for f in by_hand if f[0] == lang), key=lambda f: (-f[6], -f[2], f[1].encode()))[:4]
        expected += [(lang, i + 1, f[1]) for i, f in enumerate(own)]
    assert [(r.lang, r.rank, r.phrase) for r in ranked] == expected


def test_a_border_is_shuffled_in_lists_of_short_hashes(spark, monkeypatch):
    """Phrases that only all texts together make frequent are found, and no row is shuffled for each."""
    texts = [("en", " . ".join(["often"] * 9 + [f"w{i}x{k}" for k in range(3000)] + ["twice here"])) for i in range(4)]
    docs, none = spark.createDataFrame(texts, "lang string, text string").repartition(2), C.PhraseSet.for_phrases(0)
    tables = []
    monkeypatch.setattr(C, "written", lambda table, kind: tables.append(table) or table)
    found = C._frequent_border(docs, 1, none, None, 4)
    assert found.where("words = 1").count() == 3
    plan = tables[0]._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode" in plan[: plan.index("Exchange")]


def test_scores_beyond_64_bits_are_exact(spark):
    n, a, l, r = 10**14 + 7, 3 * 10**11 + 1, 4 * 10**12 + 3, 5 * 10**11 + 9
    rows = [("en", 0, "", n), ("en", 1, "x", l), ("en", 1, "y", r), ("en", 2, "x y", a)]
    phrases = spark.createDataFrame(rows, "lang string, words int, phrase string, count long")
    assert [s.score for s in C.score_phrases(phrases).collect()] == [1000 * a * n // (l * r)]


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert C.top_collocations(C.score_phrases(C.frequent_phrases(docs))).collect() == []
