import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridtally.llm.bpe import Transducer, encode_texts
from gridtally.llm.packing import best_bins, cut_documents, pack_pieces
from gridtally.llm.token_rows import pack_rows, token_rows
from tests.llm.texts import SCHEMA, odd_docs, odd_rows, ordered

TEXTS = ["it's ΑΣ ß İ é é\x1c12½\x85<|endoftext|> <|x 中文😀", "abab" * 5000, "!" * 9001, " a  b\n\n c \t"]


def library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return Tokenizer.from_file(path), file.read()


def ids(coder, text):
    return coder.encode(text or "", add_special_tokens=False).ids


def test_transducer_equals_the_library():
    coder, content = library("word_bpe_49k.json")
    own = Transducer(content)
    for text in TEXTS + [r[1] or "" for r in odd_rows()]:
        assert own.encode(text).tolist() == ids(coder, text)
        assert own.decode(ids(coder, text)) == coder.decode(ids(coder, text), skip_special_tokens=False)


def test_encoded_columns(spark):
    coder, content = library("word_bpe_49k.json")
    got = encode_texts(odd_docs(spark), content, decoded="back").select("doc_id", "ids", "shard").collect()
    assert ordered((r[0], r[1]) for r in got) == ordered((r[0], ids(coder, r[1])) for r in odd_rows())


def test_pieces_and_sequences(spark):
    coder, content = library("byte_bpe_50k.json")
    packed = pack_pieces(cut_documents(odd_docs(spark).drop("text").join(odd_docs(spark).select("doc_id", "text").dropDuplicates(["doc_id"]), "doc_id"), content)).collect()
    texts = {r.doc_id: b"" for r in packed}
    sequences = {}
    for r in sorted(packed, key=lambda r: r.piece):
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= 1024
    whole = {r[0]: [*ids(coder, r[1]), 2] for r in odd_rows() if r[0] not in (None, 3)}
    for doc in set(texts) & set(whole):
        pieces = {r.start: np.frombuffer(r.ids, "<u4").tolist() for r in packed if r.doc_id == doc}
        assert sum((pieces[s] for s in sorted(pieces)), []) == whole[doc]
    assert pack_pieces(cut_documents(spark.createDataFrame([], SCHEMA), content)).count() == 0


def test_stored_ids_take_less_disk_than_in_memory(spark):
    # made-up ids of a vocabulary of 50,000
    pick = np.random.default_rng(6)
    rows = [(k, 1000, pick.integers(0, 50_000, 1000).astype("<u4").tobytes()) for k in range(100)]
    packed = pack_pieces(spark.createDataFrame(rows, "doc_id long, length long, ids binary"))
    size = sum(os.path.getsize(file.removeprefix("file://")) for file in packed.inputFiles())
    assert 0 < size < 0.7 * 4 * 100_000
    assert sorted((r.doc_id, bytes(r.ids)) for r in packed.collect()) == [(k, ids) for k, _, ids in rows]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_limit_holds(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    bins, offsets = best_bins(lengths, np.array([100.0, 3.0, 5000.0]) if lengths.max() ** 2 <= 5000 else np.array([100.0, 3.0, 10_000.0]), np.ones(3), rule)
    for b in np.unique(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 10_000


def test_rows_hold_every_document(spark):
    coder, content = library("byte_bpe_50k.json")
    found = {}
    for r in token_rows(odd_docs(spark), content, size=512).collect():
        row, places = (np.frombuffer(x, np.uint16) for x in (r.input_ids, r.position_ids))
        assert len(row) == len(places) == 512 and all(places[a] == 0 for a in r.cu_seqlens if a < 512)
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            found.setdefault((doc, start), []).append(row[a:b].tolist())
    for doc, text in ((r[0], r[1]) for r in odd_rows() if r[0] not in (None, 3, 4)):
        assert sum((found[k][0] for k in sorted(k for k in found if k[0] == doc)), []) == [*ids(coder, text), 2]


def test_tightest_row_is_taken():
    assert pack_rows([5, 9, 4, 10, 2], 10) == [[3], [1], [0, 2], [4]]
