import os
import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from fleetring.llm import packing
from fleetring.llm.packing import WordEncoder, pack_documents, plan_slots, sequences


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 40), max_size=12))
def test_planned_slots_fill_sequences_without_gaps(histogram):
    places = {}
    for length, count in histogram.items():
        slots = sorted(s for s in plan_slots(histogram, 50) if s.length == length)
        for rank in range(count):
            slot = [s for s in slots if s.first_rank <= rank][-1]
            nth = rank - slot.first_rank
            places.setdefault(slot.sequence + nth // slot.each, []).append((slot.offset + nth % slot.each * length, length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 50
    total = sum(k * v for k, v in histogram.items())
    assert len(places) <= max(1, 2 * -(-total // 50))


def test_words_encode_like_whole_texts(word_file):
    with open(word_file, encoding="utf-8") as f:
        definition = f.read()
    texts = ["Dogs'. I'm HERE!!", "a b İ| é.", "x<|endoftext|>y", "", "9a,.b", "Word*** word***"]
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert WordEncoder(definition).encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_packed_pieces_hold_every_document(make_docs, texts, word_file):
    rows = texts + [texts[3], (None, "no id")]
    packed = pack_documents(make_docs(rows), word_file)
    tokenizer = Tokenizer.from_file(word_file)
    expected = []
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(str(key), k, at, np.array(ids[at : at + 4096], "<u4").tobytes()) for k, at in enumerate(range(0, len(ids), 4096))]
    found = packed.collect()
    assert sorted((str(r.doc_id), r.piece, r.start, bytes(r.ids)) for r in found) == sorted(expected)
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and 4 * r.length == len(r.ids) for r in found)
    whole = {r.sequence_id: bytes(r.ids) for r in sequences(packed).collect()}
    assert all(len(ids) <= 4 * 4096 for ids in whole.values())
    assert sum(map(len, whole.values())) == sum(len(r.ids) for r in found)
    assert all(whole[r.sequence_id][4 * r.offset :].startswith(r.ids) for r in found)


def test_no_documents_give_no_pieces(make_docs, word_file):
    assert pack_documents(make_docs([]), word_file).count() == 0


def test_packed_sequences_follow_the_mixed_order(spark, word_file, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH_SEQUENCES", 4)
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(word_file))
    # "a" has long documents, "b" short ones and "c", the largest source, lasts longest.
    rows = [(i, "word " * n, s) for i, (s, n) in enumerate([("a", 900)] * 100 + [("b", 90)] * 1000 + [("c", 300)] * 1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").localCheckpoint()
    packed = corpus_pipeline.pack_documents(spark, mixed, "").select("doc_id", "sequence_id", "offset", "length").collect()
    assert sorted(r.doc_id for r in packed) == list(range(len(rows)))
    filled = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert sorted(filled) == list(range(len(filled))) and max(filled.values()) <= 4096

    def shares(places):
        """Each source's share of the tokens in every fifth of the corpus."""
        fifths, done = [Counter() for _ in range(5)], 0
        for _, source, size in sorted(places):
            fifths[5 * done // total][source] += size / total * 5
            done += size
        return fifths

    total = sum(r.length for r in packed)
    turns = {r.doc_id: r.turn for r in mixed.collect()}
    planned = shares((turns[r.doc_id], rows[r.doc_id][2], r.length) for r in packed)
    found = shares((r.sequence_id, rows[r.doc_id][2], r.length) for r in packed)
    assert all(abs(p[s] - f[s]) < 0.1 for p, f in zip(planned, found) for s in "abc")
