"""Document operators against brute force, on small invented texts."""

from __future__ import annotations

import collections
import base64
import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from staykit.llm import bpe, exact, fingerprints, languages, neardup, packing, passages, secretscan, sharding

WORDS = "stone river light under cold morning paper seven green door über niño 雨 Тихо walking north slowly".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD_TEXTS = ["", " ", "a", "  two  spaces ", "line\n\n\nline\n", "don't l'été", "İΣς ǅ", "🙂🙂 x", "\x1c\x85 \u00a0b", "=" * 99, "ab" * 40]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def frame(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "s", 0) for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    out = [sentence(rng, rng.randrange(5, 300)) for _ in range(60)]
    shared = sentence(rng, 30)
    out[10] = shared + " " + out[10]
    out[40] = out[40] + " " + shared
    out[50] = out[20]
    edited = out[30].split()
    edited[len(edited) // 2] = "changed"
    out[55] = " ".join(edited)
    return out + ODD_TEXTS


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_encoding_equals_tiktoken_and_decodes_exactly(spark, texts):
    ranks = bpe.tokenizer_file(bpe.MULTILINGUAL_RANKS)
    pattern = bpe.SPLIT_PATTERN.format(**bpe.UNICODE_CLASSES)
    own = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    rows = by_id(bpe.decode(bpe.encode(frame(spark, texts), ranks, offsets=True), ranks))
    for i, text in enumerate(texts):
        ids = own.encode_ordinary(text)
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == ids
        assert bytes(rows[i]["decoded"]).decode() == text
        assert rows[i]["offsets"] == (own.decode_with_offsets(ids)[1] if ids else [])


def test_cut_character_is_readable(spark):
    row = spark.createDataFrame([(bytearray("é".encode()[:1]),)], "b binary").select(bpe.readable(F.col("b"))).first()
    assert row[0] == "\ufffd"


def test_packing_places_every_token_once(spark, texts):
    definition = bpe.tokenizer_file(packing.TOKENIZER)
    pieces = packing.tokenised_pieces(frame(spark, texts), definition, capacity=256)
    tokenizer = bpe.WordEncoder(definition).tokenizer
    ids: dict[int, list] = {}
    for r in sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    for i, text in enumerate(texts):
        assert ids[i] == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID]
    packed = packing.pack(pieces.drop("ids"), capacity=256).collect()
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    total = sum(map(len, ids.values()))
    for slots in sequences.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(r["length"] for r in packed) == total and len(sequences) <= 1.1 * total / 256 + 1


def test_plan_is_near_the_lower_bound_at_any_scale():
    lengths = np.random.default_rng(1).gamma(1.5, 500, 5000).astype(int).clip(1, 4096)
    for times in (1, 1000):
        slots = packing.plan_slots(np.bincount(lengths, minlength=4097) * times, 4096)
        assert max(s.sequence + s.sequences for s in slots) <= 1.01 * lengths.sum() * times / 4096 + 1


def test_equal_documents(spark):
    rows = by_id(exact.equal_documents(frame(spark, ["a b", "ab", "a  b", None, " ", "c", "a  b"])))
    assert [rows[i]["keep_id"] for i in range(7)] == [2, 2, 2, 4, 4, 5, 2]
    assert rows[0]["group_size"] == 4 and rows[2]["kept"] and not rows[6]["kept"]
    assert rows[0]["text_sha256"] == hashlib.sha256(b"ab").hexdigest()


def test_shards_are_contiguous_and_balanced(spark, texts):
    rows = sorted(sharding.balanced_shards(frame(spark, texts), 4).collect(), key=lambda r: r["doc_id"])
    shards = [r["shard"] for r in rows]
    assert shards == sorted(shards) and set(shards) == {0, 1, 2, 3}
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(4):
        assert [r["slot"] for r in rows if r["shard"] == s] == list(range(shards.count(s)))


def test_fingerprints_of_edited_texts(spark, texts):
    rows = by_id(fingerprints.edited_fingerprints(frame(spark, texts)))
    for i, text in enumerate(texts):
        cut, following = len(text) // 4, texts[(i + 1) % len(texts)]
        edited = text[: len(text) - cut] + following[:cut]
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i]["near_next"] <= 1 and 0 <= rows[i]["near_edited"] <= 1
    assert rows[20]["fingerprint"] == rows[50]["fingerprint"]
    long = [i for i, text in enumerate(texts) if len(text.split()) > 100]
    assert np.mean([rows[i]["near_edited"] > rows[i]["near_next"] for i in long]) == 1


def test_short_texts_inside_longer_ones_are_found(spark):
    rng = random.Random(15)
    docs = []
    for _ in range(20):
        short = sentence(rng, 8)
        docs += [short, sentence(rng, 40) + " " + short + " " + sentence(rng, 40)]
    rows = by_id(fingerprints.edited_fingerprints(frame(spark, docs)))
    assert all(rows[i]["near_next"] == 1 for i in range(0, 40, 2))


def test_languages_of_held_out_documents(spark, sf001):
    labels = by_id(spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("lang IS NOT NULL"))
    found = [r for r in languages.identified_documents(spark, sf001).collect() if r["held_out"] and r["doc_id"] in labels]
    assert len(found) > 100
    assert np.mean([r["lang_pred"] == labels[r["doc_id"]]["lang"] for r in found]) > 0.98


def test_probabilities_of_a_context_add_up():
    counts = {b"abca": 30.0, b"bcab": 20.0, b"cabc": 25.0}
    grams = np.array([list(g) for g in counts])
    model = languages.build_model(["x"], np.zeros(3, dtype=int), grams, np.array(list(counts.values())))
    n = int(model.symbols.max()) + 1
    shares = np.exp2(-model.bits.reshape(-1, n)).sum(axis=1)
    assert (shares <= 1.0001).all()


def test_secrets(spark):
    # Made up for the test: none of these is a real credential.
    key, loose = "AKIA" + "Q7ZT" * 4, "zQ8vT1nXw4LmR7sKd2Hy9BfJ"
    lines = [f"api_key: '{loose}'", f"x {key} y", "é 0123456789abcdef0 🙂", f"note {loose} end", "secret:token:understandingcommunication", None]
    lines += ["an extraordinarilylongordinaryword here"]
    docs = frame(spark, lines)
    words = "understanding responsibility internationally straightforward communication organisation environment".split()
    training = frame(spark, [" ".join(words)] * 40)
    ratios = secretscan.train(secretscan.labelled_tokens(training))
    rows = by_id(secretscan.with_spans(docs, ratios))

    def spans(i):
        return [(s["kind"], s["start"], s["end"]) for s in rows[i]["spans"]]

    assert spans(0) == [("assign", 0, len(lines[0]) - 1)]
    assert spans(1) == [("access", 2, 2 + len(key))]
    assert spans(2) == [("hex", 2, 19)]
    assert spans(3) == [("random", 5, 5 + len(loose))]
    assert spans(4) == spans(5) == spans(6) == []
    clean = secretscan.with_spans(docs, ratios).select(secretscan.redacted(F.col("text"), F.col("spans")).alias("t"))
    assert [r["t"] for r in clean.collect()][1:3] == ["x [SECRET] y", "é [SECRET] 🙂"]


@pytest.mark.parametrize("units, operator, cut", [
    (passages.WORDS, passages.without_repeated_passages, lambda t: t.encode().split()),
    (passages.LINES, passages.without_repeated_lines, lambda t: [x for x in t.split("\n") if x]),
])
def test_repeats(spark, texts, units, operator, cut):
    own = [*texts, " ".join(["over and"] * 40), "\n".join("abcabcabc"), "x\na\nb\nc\ny"]
    rows, seen = by_id(operator(frame(spark, own))), set()
    for i, text in enumerate(own):
        parts = cut(text)
        gone = [False] * len(parts)
        for k in range(len(parts) - units.window + 1):
            window = tuple(parts[k : k + units.window])
            if window in seen:
                gone[k : k + units.window] = [True] * units.window
            seen.add(window)
        for size in range(1, units.window if units.least_words else 1):
            for k in range(len(parts) - size + 1):
                window = tuple(parts[k : k + size])
                if len("\n".join(window).encode().split()) >= units.least_words:
                    if window in seen:
                        gone[k : k + size] = [True] * size
                    seen.add(window)
        assert (rows[i]["n_units"], rows[i]["n_removed"]) == (len(parts), sum(gone))
        assert cut(rows[i]["kept"]) == [p for p, g in zip(parts, gone) if not g]


def test_one_or_two_long_lines_that_stand_earlier_go(spark):
    rng = random.Random(14)
    long, half, other = sentence(rng, 30), sentence(rng, 12), sentence(rng, 12)
    docs = [f"{long}\n{half}\n{other}", long, f"start\n{half}\n{other}\nend", f"{half}\nend", f"{long}\n{long}"]
    rows = by_id(passages.without_repeated_lines(frame(spark, docs)))
    assert [rows[i]["kept"] for i in range(5)] == [docs[0], "", "start\nend", docs[3], ""]


def test_near_duplicates(spark, texts):
    rows = by_id(neardup.near_duplicates(frame(spark, texts)))
    groups = {i: r["group_id"] for i, r in rows.items()}
    assert groups[50] == 20 and groups[55] == 30
    assert sum(i != g for i, g in groups.items() if i < 60) == 2


def with_words_replaced(rng: random.Random, text: str, places) -> str:
    words = text.split()
    for place in places:
        words[place] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def test_copies_that_resemble_only_their_original_are_one_group(spark):
    rng = random.Random(12)
    original = sentence(rng, 300)
    copies = [with_words_replaced(rng, original, rng.sample(range(300), 36)) for _ in range(80)]
    rows = by_id(neardup.near_duplicates(frame(spark, [*copies, original])))
    assert {r["group_id"] for r in rows.values()} == {0}


def test_evenly_spread_edits_are_found(spark):
    rng = random.Random(13)
    originals = [sentence(rng, 300) for _ in range(60)]
    edited = [with_words_replaced(rng, text, range(3, 300, 6)) for text in originals]
    rows = by_id(neardup.near_duplicates(frame(spark, originals + edited)))
    assert sum(rows[60 + i]["group_id"] == i for i in range(60)) >= 58


def test_few_texts_are_aligned_that_only_share_a_passage(spark, monkeypatch):
    rng = random.Random(15)
    passage = sentence(rng, 300)
    docs = [f"{with_words_replaced(rng, sentence(rng, 85), range(85))} {passage}" for _ in range(120)]
    docs.append(with_words_replaced(rng, docs[70], range(0, 385, 20)))
    tried, verified = [], neardup.verified
    monkeypatch.setattr(neardup, "verified", lambda pairs, texts: tried.append(pairs.count()) or verified(pairs, texts))
    rows = by_id(neardup.near_duplicates(frame(spark, docs)))
    assert {i: r["group_id"] for i, r in rows.items() if i != r["group_id"]} == {120: 70}
    assert sum(tried) < 10 * len(docs)


def test_word_bins_bound_the_words_that_texts_share():
    rng = random.Random(16)
    for n in (0, 5, 400, 9000):
        a, b = (" ".join(f"w{rng.randrange(n + 1)}" for _ in range(n)).encode() for _ in "ab")
        (bins, beyond), (other, other_beyond) = neardup.word_bins(a), neardup.word_bins(b)
        rows = np.frombuffer(bins, dtype=np.uint64).reshape(1, -1)
        most = neardup.most_shared(rows, np.array([beyond]), np.frombuffer(other, dtype=np.uint64), other_beyond)[0]
        shared = neardup.shared_words(neardup.word_hashes(a), neardup.word_hashes(b))
        assert shared == (collections.Counter(a.split()) & collections.Counter(b.split())).total()
        assert shared <= most <= n


def test_alignment_equals_plain_dynamic_programming():
    rng = random.Random(8)
    for _ in range(60):
        a = [rng.randrange(6) for _ in range(rng.randrange(1, 30))]
        b = [x for x in a if rng.random() > 0.1]
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert neardup.aligned_similarity(a, b, 0.0) == table[-1][-1] / max(len(a), len(b))


def test_narrow_and_cut_alignments_equal_plain_dynamic_programming():
    rng = random.Random(9)
    for _ in range(80):
        a = [rng.randrange(50) for _ in range(rng.randrange(1, 400))]
        b = [x for x in a if rng.random() > 0.12] + [rng.randrange(50) for _ in range(rng.randrange(12))]
        band = rng.choice([1, 3, 20, 60, 500])
        if abs(len(a) - len(b)) > band:
            continue
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y and abs(i - j) <= band else max(table[i, j + 1], table[i + 1, j])
        assert neardup.matched_words(a, b, band) == table[-1, -1]
        whole = neardup.aligned_similarity(a, b) >= neardup.SIMILARITY
        assert neardup.similar(np.array(a), np.array(b)) == whole


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a bigint, b bigint")
    assert {r["doc_id"]: r["group_id"] for r in neardup.components(links).collect()} == {i: 0 for i in range(1, 41)} | {101: 100}


OPERATORS = {
    "encode": lambda d: bpe.encode(d, bpe.tokenizer_file(bpe.MULTILINGUAL_RANKS)),
    "pack": lambda d: packing.pack_documents(d, bpe.tokenizer_file(packing.TOKENIZER)),
    "equal": exact.equal_documents,
    "shard": sharding.balanced_shards,
    "fingerprint": fingerprints.edited_fingerprints,
    "language": lambda d: languages.identify(d, languages.train(d)),
    "secrets": lambda d: secretscan.with_spans(d, secretscan.train(secretscan.labelled_tokens(d))),
    "passages": passages.without_repeated_passages,
    "lines": passages.without_repeated_lines,
    "near": neardup.near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    """Null and repeated ids, null texts, a very long text and columns with
    the operators' own names: one result per row. No rows: no result."""
    texts = ["same text", "same text", None, None, "", "long word " * 20_000, "null id", None]
    docs = frame(spark, texts, [1, 1, 2, 3, 3, 4, None, None])
    for column in ("place", "block", "kept", "content", "hash", "ids", "shard", "sketch", "runs", "length"):
        docs = docs.withColumn(column, F.lit("x"))
    rows = OPERATORS[name](docs).collect()
    assert len({(r["doc_id"], r.asDict().get("piece", 0)) for r in rows}) >= 5
    assert len([r for r in rows if r.asDict().get("piece", 0) == 0]) == len(texts)
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(5)
    texts = [sentence(rng, 80) for _ in range(30)]
    texts += [texts[0], texts[1] + " end", "1234 5678", None]
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == set(range(30))


def test_stages_keep_clashing_columns_and_take_empty_tables(spark, texts):
    extra = ("row_key", "lang_pred", "spans", "credentials", "filled_lang", "kept", "bits")
    docs = frame(spark, texts, [1, *range(1, len(texts))])
    for column in extra:
        docs = docs.withColumn(column, F.concat(F.lit(column), "doc_id"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), "").count() == 0
        docs = stage(spark, docs, "")
    assert docs.count() > 50 and docs.where(" OR ".join(f"{c} != '{c}' || doc_id" for c in extra)).count() == 0


def test_texts_in_no_learned_language_go(spark, sf001):
    """The foreign texts are made up for the test."""
    rng = random.Random(17)
    foreign = [
        "La mattina dopo il vento era calato e il porto sembrava dormire sotto una luce pallida, mentre i pescatori tornavano.",
        "На следующее утро ветер стих, и гавань казалась спящей под бледным светом, а рыбаки медленно возвращались домой.",
        "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(300)),
        base64.b64encode(rng.randbytes(240)).decode(),
    ]
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select(*SCHEMA.replace(",", "").split()[::2])
    added = spark.createDataFrame([(-1 - i, text, None, "s", 0) for i, text in enumerate(foreign)], SCHEMA)
    left = corpus_pipeline.identify_language(spark, docs.unionByName(added), "")
    assert left.where("doc_id < 0").count() == 0
    labelled = docs.where("lang IS NOT NULL AND text RLIKE '[a-zA-Z]'")
    assert labelled.join(left, "doc_id", "left_anti").count() <= 0.01 * labelled.count()


def test_many_secrets_in_one_text_take_little_time(spark):
    """The checksums and the key are made up for the test."""
    sums = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(16_000)]
    text = "\n".join(f"{s}  file{i}" for i, s in enumerate(sums)) + "\nzQ8vT1nXw4LmR7sKd2Hy9BfJ"
    ratios = secretscan.train(secretscan.labelled_tokens(frame(spark, ["understanding responsibility organisation"] * 40)))
    docs = frame(spark, [text])
    secretscan.with_spans(frame(spark, ["x"]), ratios).collect()
    start = time.monotonic()
    spans = secretscan.with_spans(docs, ratios).first()["spans"]
    took = time.monotonic() - start
    assert [(s["start"], s["end"]) for s in spans[:-1]] == [(m.start(), m.end()) for m in re.finditer("[0-9a-f]{64}", text)]
    assert spans[-1]["kind"] == "random" and took < 15
    clean = docs.select(secretscan.cleaned(F.col("text"), ratios)).first()[0]
    assert clean == "\n".join(f"[SECRET]  file{i}" for i in range(16_000)) + "\n[SECRET]"


def test_repeated_and_missing_ids_lose_and_double_nothing(spark):
    rng = random.Random(16)
    a, b, c, d = (sentence(rng, 80) for _ in range(4))
    docs = frame(spark, [a, b, b, c, a, d], [1, 2, 2, 3, 3, None])
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    rows = sorted(((r["doc_id"] or 0, r["text"]) for r in docs.collect()))
    assert rows == [(0, d), (1, a), (2, b), (3, c)]


def test_packed_sequences_hold_their_tokens(spark, texts):
    rows = corpus_pipeline.pack_sequences(spark, frame(spark, texts), "").collect()
    tokenizer = bpe.WordEncoder(bpe.tokenizer_file(packing.TOKENIZER)).tokenizer
    for r in rows:
        ids = [*tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids, packing.END_ID]
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids[r["start"] : r["start"] + r["length"]]


def test_every_stage_hands_on_the_columns_of_documents(spark, texts):
    docs = frame(spark, texts)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns


def test_token_ids_are_handed_on_in_small_batches(spark, monkeypatch):
    class Texts:
        def mapInArrow(self, run, schema):
            return run

    monkeypatch.setattr(packing, "whole_texts", lambda docs: Texts())
    run = packing.tokenised_pieces(spark.range(1), packing.tokenizer_file(packing.TOKENIZER))
    texts = pa.RecordBatch.from_pydict({"doc_id": list(range(1200)), "text": ["some words"] * 1200})
    batches = list(run(iter([texts])))
    assert [doc_id for b in batches for doc_id in b["doc_id"].to_pylist()] == list(range(1200))
    assert max(b.num_rows for b in batches) <= 500
