"""Page extraction, ranked search and token alignment on small invented rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from staykit.llm import alignment, search
from staykit.llm.bpe import as_characters, tokenizer_file

WORDS = "stone river light under cold morning paper seven green door über niño 雨 Тихо walking north".split()
ODD = ["", " ", "a", "  two  spaces ", "line\n\n\nline\n", "don't l'été", "İΣς ǅ", "🙂🙂 x", "\x1c\x85  b", "=" * 99, "<s> <|endoftext|>", "▁x", None]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n))


def documents(spark, texts, ids=None):
    rows = [(i, t, "x", 1) for i, t in zip(range(len(texts)) if ids is None else ids, texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, row string, score int")


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def texts_of(df):
    return {r["page_id"]: r["text"] for r in df.collect()}


def test_search_equals_brute_force(spark):
    rng = random.Random(2)
    texts = [sentence(rng, rng.randrange(1, 80)) for _ in range(300)] + ODD
    texts += texts[:30]
    items = [(7, sentence(rng, 12)), (7, None), (8, "stone1 stone1 RIVER2 ÜBER3"), (9, "nowhere"), (None, texts[5])]
    found = search.search(documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"), 20).collect()

    def cut(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [cut(t) for t in texts]
    n_docs, total = sum(map(bool, held)), sum(map(len, held))
    for item, text in items:
        scores = []
        for i, words in enumerate(held):
            m, score = 75 + 25 * len(words) * n_docs // total, 0
            for term in cut(text):
                df, tf = sum(term in h for h in held), words.count(term)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m)) if tf else 0
            scores.append((-score, i))
        expected = [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:20], 1) if s]
        if text is not None:
            assert sorted((r["rank"], r["doc_id"], r["score"]) for r in found if r["item_id"] == item) == expected


def test_no_new_accumulators_once_bounds_are_too_low():
    corpus = search.Corpus(100, 1000, {b"rare": 1, b"common": 90})
    weights = {t: corpus.weight(t) for t in corpus.frequencies}
    index = search.Index(["rare"] * 3 + ["common"] * 50, weights, corpus)
    query = [(b"rare", 1, 10**12), (b"common", 1, weights[b"common"] * 10**6)]
    documents, scores = search.best_documents(index, query, 0, 2)
    assert documents.tolist() == [0, 1, 2] and len(set(scores.tolist())) == 1


@pytest.fixture(scope="module")
def tokenizer_files():
    return tokenizer_file(alignment.BYTE_TOKENIZER), tokenizer_file(alignment.PIECE_TOKENIZER)


@pytest.mark.parametrize("broadcast_pairs", [alignment.BROADCAST_PAIRS, 0])
def test_alignment_equals_brute_force(spark, tokenizer_files, broadcast_pairs):
    rng = random.Random(3)
    texts = [sentence(rng, rng.randrange(1, 30)) for _ in range(40)] + ODD
    a_side = Tokenizer.from_str(tokenizer_files[0].decode())
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_files[1])
    character = {as_characters(bytes([b])): b for b in range(256)}
    names = {i: t for t, i in a_side.get_vocab().items()}
    rows, counts = [], {}
    for text in texts:
        data = (" " + (text or "")).encode()
        a = a_side.encode(data.decode(), add_special_tokens=False).ids
        b = b_side.encode(text or "")
        sides = []
        for ids, token in ((a, lambda i: bytes(character[c] for c in names[i])),
                           (b, lambda i: bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode())):
            at, spans = 0, []
            for i in ids:
                spans.append((i, at, at := at + len(token(i))))
            sides.append((b"".join(map(token, ids)), spans))
        if not text or sides[0][0] != data or sides[1][0] != data:
            rows.append(None)
            continue
        (_, a), (_, b) = sides
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [tuple([str(i) for i, _, e in side if start < e <= end] for side in (a, b)) for start, end in zip([0, *ends], ends)]
        for link in links:
            counts[link] = counts.get(link, 0) + 1
        rows.append((len(a), len(b), links, groups))
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    aligned = alignment.align(documents(spark, texts), *tokenizer_files)
    found = alignment.with_counts(aligned, alignment.pair_counts(aligned), broadcast_pairs).collect()
    assert len(found) == len(texts)
    for r in found:
        own = (r["n_a"], r["n_b"], r["n_links"], r["n_groups"], r["n_group_links"], r["n_best"], r["count_sum"], r["groups_sha256"])
        if rows[r["doc_id"]] is None:
            assert own == (0, 0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, links, groups = rows[r["doc_id"]]
        written = ";".join(",".join(a) + "|" + ",".join(b) for a, b in groups)
        assert own == (
            n_a, n_b, len(links), len(groups), sum(len(a) * len(b) for a, b in groups), sum(counts[x] == highest[x[1]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(written.encode()).hexdigest(),
        )


def test_products_of_sparse_rows_equal_dense_ones():
    rng = np.random.default_rng(4)
    a, b = (rng.random((9, 12)) < 0.3), (rng.random((12, 7)) < 0.3)
    packed = [alignment.Rows(np.concatenate(([0], np.cumsum(m.sum(axis=1)))), np.nonzero(m)[1]) for m in (a, b)]
    row, column, value = alignment.product(*packed)
    dense = a.astype(int) @ b.astype(int)
    assert [row.tolist(), column.tolist()] == [x.tolist() for x in np.nonzero(dense)] and value.tolist() == dense[dense > 0].tolist()
    ends_a, ends_b = np.array([2, 3, 6, 9]), np.array([1, 3, 5, 6, 9])
    linked = zip(*(x.tolist() for x in alignment.group_links(*alignment.groups(ends_a, ends_b))))
    assert list(linked) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2), (2, 3), (3, 4)]


def test_links_cost_tokens_not_bytes():
    far = 10**12
    at_a, at_b = alignment.overlap_links(np.array([3, far, far + 4]), np.array([far - 1, far, far + 4]))
    assert list(zip(at_a.tolist(), at_b.tolist())) == [(0, 0), (1, 0), (1, 1), (2, 2)]
