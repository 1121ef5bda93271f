"""Two tokenizers aligned over small texts, compared with a plain two-pointer version."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from amity.llm.sparse import Rows, row_products, starts_of
from amity.llm.token_alignment import align_tokenizers, byte_letters

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(text, first, second):
    """Links and groups of one text, token by token."""
    if not text:
        return [], []
    a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
    letters = byte_letters()
    bytes_a = [bytes(letters[c] for c in token) for token in a.tokens]
    bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, second.id_to_piece(b))]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return [], []
    spans = [[(i, e - len(x), e) for i, x, e in zip(ids, parts, np.cumsum([*map(len, parts)]).tolist())] for ids, parts in ((a.ids, bytes_a), (b, bytes_b))]
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    cuts, groups, begin = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}), [], 0
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for i, s, e in own if begin < e <= cut) for own in spans))
        begin = cut
    return links, groups


@pytest.mark.parametrize("chunk_chars", [100, 10**6])
def test_equals_a_plain_alignment(spark, chunk_chars):
    # Made-up texts, among them strings that look like special tokens and a character that pieces cannot spell.
    texts = ["the cat sat, unbelievably.", "the cat", None, "", " ", "  two  spaces \n\n and\tmore ", "trailing\r\n x", "</s> <|endoftext|> <0x41>", "a▁b",
             "l'été où ça ﬁnit 　 ½ 🙂🙂", "x" * 3000, "the cat sat, unbelievably.", "\xa0\x00\x1f end", "don't DON'T we'll"]
    docs = spark.createDataFrame([(i % 12, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, units int").repartition(3)
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    plain = [plain_alignment(t, first, second) for t in texts]
    times = Counter(pair for links, _ in plain for pair in links)
    most = defaultdict(int)
    for (_, b), n in times.items():
        most[b] = max(most[b], n)
    want = [(i % 12, len(groups), len(links), ";".join(groups), sum(times[p] == most[p[1]] for p in links), sum(times[p] for p in links))
            for i, (links, groups) in enumerate(plain)]
    got = align_tokenizers(docs, *FILES, whole_groups=True, chunk_chars=chunk_chars)
    assert sorted(map(tuple, got.select("doc_id", "n_groups", "n_links", "groups", "n_best", "count_sum").collect())) == sorted(want)
    assert {r.doc_id for r in got.collect() if r.n_a == 0} == {2, 3, 8}


def test_groups_are_hashed_unless_asked_for(spark):
    docs = spark.createDataFrame([(None, "one two"), (5, None)], "doc_id long, text string")
    whole, hashed = ({r.doc_id: r.groups for r in align_tokenizers(docs, *FILES, whole_groups=w).collect()} for w in (True, False))
    assert hashed == {None: hashlib.sha256(whole[None].encode()).hexdigest(), 5: ""}


def test_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


def test_sparse_products_equal_dense_ones():
    random = np.random.default_rng(5)
    for shape in ((3, 4, 5), (7, 2, 9), (4, 6, 1), (1, 1, 1)):
        a, b = (random.integers(-2, 3, s) * (random.random(s) < 0.5) for s in (shape[:2], shape[1:]))
        rows = [Rows(starts_of((m != 0).sum(axis=1)), np.nonzero(m)[1], m[m != 0], m.shape[1]) for m in (a, b)]
        product = row_products(*rows)
        dense = np.zeros((shape[0], shape[2]), int)
        dense[product.owners(), product.columns] = product.values
        assert (dense == a @ b).all()
