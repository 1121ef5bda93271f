"""Packed sequences hold every token once, without gaps and with little padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from amity.llm import queries
from amity.llm.packing import OpenWindows, pack_documents
from amity.llm.tokens import WordEncoder
from tests.conftest import tables_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test: texts with marks that tokenizers treat specially.
ODD = ["", "plain words, plain!", "it's they'll 12 3.5 'tis", "été É x y\x1cz", "a<|endoftext|>b <|endoftext|> <|startoftext|>",
       "<| odd |>", "ΟΔΟΣ İI 🙂👩‍👩‍👧 ñ", "́ starts with an accent ́", "word\n\n\tword\r\nword \x0b\x0c w", "日本語のテキスト。", "x" * 5000,
       "ÉCOLE!! Straße, ÿ Ÿ º µ ×÷ naïve-ish_ (a) a<b 'a' <|x ción### !!a À\u0301 e\u0301 a\x00b {~} 1a a1 \x1fa\x85b\xa0c"]


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(FILE)
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_encoder_gives_the_tokenizers_ids():
    with open(FILE) as file:
        vocabulary = file.read()
    for remembered in (400_000, 5):
        encoder = WordEncoder(vocabulary, "<|endoftext|>", remembered)
        for _ in range(2):
            assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(ODD)] == plain_ids(ODD)


def test_words_and_marks_are_encoded_once():
    with open(FILE) as file:
        encoder = WordEncoder(file.read(), "<|endoftext|>")
    encoder.encode(["Écoles!!! école### rain### RAIN!!!"])
    assert {"écoles", "école", "rain", "!!!", "###"} <= {piece.decode() for piece in encoder.known}


def check_pieces(pieces, texts, size):
    """pieces: rows; texts: (doc_id, text) with distinct ids.  Returns the share of padding."""
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, p.length, p.ids_crc32 if "ids_crc32" in p else zlib.crc32(p.ids), p.doc_tokens))
    for own in sequences.values():
        ends = [0, *[offset + length for offset, length in sorted(own)]]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= size
    want = {}
    for (doc_id, _), ids in zip(texts, plain_ids([text or "" for _, text in texts])):
        want[doc_id] = np.array(ids + [1], "<u4")
    assert documents.keys() == want.keys()
    for doc_id, own in documents.items():
        ids, at = want[doc_id], 0
        for start, length, crc, total in sorted(own):
            assert start == at and total == len(ids) and crc == zlib.crc32(ids[start:start + length].tobytes())
            at += length
        assert at == len(ids)
    return 1 - sum(len(i) for i in want.values()) / size / len(sequences)


def test_windows_stay_bounded():
    windows, closed = OpenWindows(10, 3, 0), []
    for i, length in enumerate([6, 7, 8, 9, 3, 2, 4, 10]):
        closed += windows.place((i,), length)
        assert len(windows.pieces) <= 3
    assert [p[0] for p in closed] == [2, 1, 4, 3, 7]  # the fullest, one filled exactly, the fullest, one full at once


def test_odd_texts(spark):
    docs = [(i, text) for i, text in enumerate([*ODD, None, "many words " * 3000])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    check_pieces(pack_documents(frame, FILE, size=64, open_windows=4).collect(), docs, 64)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_stored_documents(spark):
    path = tables_dir("sf0.001")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    assert check_pieces(queries.packed_sequences(spark, path).collect(), docs, 2048) < 0.02


def test_encoder_lets_go_of_rare_words():
    with open(FILE) as file:
        encoder = WordEncoder(file.read(), "<|endoftext|>", 1)
    first = encoder.encode(["one two", "three"])
    encoder.encode(["four"])
    assert encoder.older
    encoder.forget_rare()
    assert not encoder.older and encoder.encode(["one two", "three"]) == first
