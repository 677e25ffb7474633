import hashlib
import re
import time
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from fleetring.llm import jaccard_join, line_dedup
from fleetring.llm.components import connected_components
from fleetring.llm.exact_dedup import combine, find_exact_copies, fingerprint
from fleetring.llm.hash_index import HashIndex
from fleetring.llm.jaccard_join import link_similar
from fleetring.llm.line_dedup import drop_repeated_lines
from fleetring.llm.repeat_index import remove_repeats
from fleetring.llm.tables import written
from fleetring.session import shared_dir

SPACE = " \t\n\x0b\x0c\r"


def test_hash_index_finds_its_keys_alone():
    keys = np.random.default_rng(2).integers(-(2**63), 2**63, (5000, 2))
    index = HashIndex.from_bytes(HashIndex(*keys[:4000].T, n=np.arange(4000)).to_bytes())
    here, found = index.find(*keys.T)
    assert here.tolist() == [True] * 4000 + [False] * 1000
    assert found["n"].tolist() == list(range(4000))
    assert not HashIndex(*keys[:0].T).find(*keys.T)[0].any()


def lines_by_hand(rows, min_chars, min_docs):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    holders = defaultdict(list)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        gone = lambda k: len(k) >= min_chars and len(holders[k]) >= min_docs and i != max(x for x in holders[k] if x is not None)
        kept = [line for line in lines if not gone(key(line))]
        out.append((str(i), "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


@pytest.mark.parametrize("share", [1e-5, 0.2, 2])
def test_repeated_lines_stay_in_the_last_document(make_docs, texts, monkeypatch, share):
    monkeypatch.setattr(line_dedup, "FREQUENT_SHARE", share)
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 1)
    rows = [(i, f"{t}\n  Shared line number ONE, é\nshared line number {i % 2}" if t and i % 3 else t) for i, t in texts]
    rows.append((None, "shared line number one, é\nown"))
    cleaned = drop_repeated_lines(make_docs(rows), min_chars=20)
    assert sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in cleaned.collect()) == lines_by_hand(rows, 20, 5)


def test_fingerprints_of_chunks_combine():
    assert combine(fingerprint(b"some "), fingerprint(b"text"), 4) == fingerprint(b"some text")


@pytest.mark.parametrize("modulus", [None, 7])
def test_exact_copies_share_the_longest_text(make_docs, texts, modulus):
    rows = [*texts, (None, texts[2][1]), (900, "x" * 200), (901, " " + "x" * 200)]
    options = {"chunk_bytes": 64} | ({"modulus": modulus} if modulus else {})
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(dict.fromkeys(map(ord, SPACE)))].append((-len(text or ""), i is None, i))
    expected = []
    for dense, own in groups.items():
        keep = min(own)[2]
        expected += [(str(i), keep, len(own), i == keep, hashlib.sha256(dense.encode()).hexdigest()) for _, _, i in own]
    found = find_exact_copies(make_docs(rows), **options).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in found) == sorted(expected)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 230)]}


def similar_by_hand(rows, words, percent):
    sets = {}
    for i, text in rows:
        found = (text or "").encode().lower().split()
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    up = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    up[a] = up[b] = min(up[a], up[b])
    return sorted((i, len(sets[i]), up[i]) for i in sets)


def test_sketches_differ_no_more_than_their_sets():
    draw = np.random.default_rng(3)
    pool = draw.integers(0, 2**63, 3000).astype("u8")
    for size in (1, 30, 500, 2000):
        for changed in (0, 1, size // 10, size // 2):
            one, other = pool[:size], np.r_[pool[changed:size], pool[2000 : 2000 + changed]]
            a, b = jaccard_join.parity_sketch(one), jaccard_join.parity_sketch(other)
            assert np.bitwise_count(a ^ b).sum() <= len(np.setxor1d(one, other))
    sets = [pool[:100], pool[5:105], pool[10:110], pool[1000:1100], pool[60:160], pool[1000:1140]]
    first = jaccard_join.may_link(np.array([len(s) for s in sets]), [jaccard_join.parity_sketch(s) for s in sets], 90)
    assert first.tolist() == [0, 0, 0, 3, 4, 5]


@pytest.mark.parametrize("block, group", [(1_000_000, 10_000), (300, 10_000), (300, 3)])
def test_similar_documents_link(make_docs, texts, monkeypatch, block, group):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", group)
    rows = [r for r in texts if len(r[1] or "") < 5000]
    found = link_similar(make_docs(rows), words=2, percent=75).collect()
    assert sorted(map(tuple, found)) == similar_by_hand(rows, 2, 75)


def test_rows_without_an_id_link_with_nothing(make_docs):
    found = link_similar(make_docs([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")])).collect()
    assert sorted(map(str, map(tuple, found))) == ["(3, 2, 3)", "(3, 2, 3)", "(None, 2, None)"]


def passages_by_hand(rows):
    seen, out = set(), []
    for i, text in sorted(rows):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at : at + 100])
        spans = sum(at - 1 not in gone for at in gone)
        out.append((i, bytes(b for at, b in enumerate(data) if at not in gone), len(data), len(gone), spans))
    return out


@pytest.mark.parametrize("batches", [1, 4])
def test_later_passages_go(make_docs, texts, batches):
    found = remove_repeats(make_docs(texts), batches=batches).collect()
    assert sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found) == passages_by_hand(texts)


def test_the_index_of_passages_goes_when_it_is_read(spark, make_docs, texts):
    remove_repeats(make_docs(texts))
    folder = Path(shared_dir(spark).removeprefix("file:"), "repeat-index")
    assert folder.is_dir() and not list(folder.iterdir())


def test_a_written_table_leaves_no_shuffle_files(spark):
    blocks = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    before = shuffled()
    table = written(spark.range(100).repartition(3, "id"), "numbers")
    until = time.monotonic() + 30
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 100


def test_no_documents_give_no_rows(make_docs):
    empty = make_docs([])
    for result in (drop_repeated_lines(empty), find_exact_copies(empty), link_similar(empty), remove_repeats(empty)):
        assert result.count() == 0
