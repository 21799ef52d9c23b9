"""Text operators against brute-force versions, on the stored tables and on small made-up rows with odd cases."""

import os
from hashlib import sha256
from itertools import combinations
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

import corpus_pipeline
from starloom.llm import bytebpe, hmm, jaccard, langid, mixing, queries, sharding, tokenfiles

WORDS = [f"w{i}" for i in range(200)]
LONG = " ".join(WORDS * 30)
#: Made-up rows: nulls, no words, few words, copies, one changed word, a long text, an extra column with a clashing name.
ODD_ROWS = [
    (1, None, "a", 0), (2, "", "a", 0), (3, " \n\t ", None, 0), (4, "one two", "b", 0), (5, "One  TWO", "b", 0),
    (6, " ".join(WORDS[:60]), None, 0), (7, " ".join(WORDS[:60]), "c", 0), (8, " ".join([*WORDS[:59], "x"]), "c", 0),
    (9, " ".join(WORDS[:30]), "c", 0), (10, LONG, "d", 0), (11, LONG + " end", "d", 0), (12, "Ünïcode   spaces…", "d", 0),
]
SCHEMA = "doc_id long, text string, source string, size int"


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def brute_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_near_duplicates_on_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(odd_docs).collect()}
    assert found == brute_groups([r[:2] for r in ODD_ROWS])
    assert found[8][1] == 6 and found[5][1] == 4 and found[11][1] == 10
    assert jaccard.near_duplicates(no_docs).count() == 0


def test_long_texts_that_share_passages_are_told_apart_early(spark, monkeypatch):
    """Five made-up texts of 2,000 words; each two share a passage of 500."""
    passages = {pair: " ".join(f"w{pair[0]}{pair[1]}x{i}" for i in range(500)) for pair in combinations(range(5), 2)}
    rows = [(k, " ".join(text for pair, text in passages.items() if k in pair)) for k in range(5)]
    compared, plausible = [], jaccard._plausible

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return plausible(pairs, *rest)

    monkeypatch.setattr(jaccard, "_plausible", counted)
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k for k in range(5)}
    assert compared[-1] == 0


def test_near_duplicates_of_edited_copies(spark):
    """Made-up copies of one text with more and more changed words: some link to the original, some only to each other."""
    random = np.random.default_rng(1)
    rows = []
    for i in range(120):
        words = [*WORDS[:80]]
        for k in random.choice(80, i // 12, replace=False):
            words[k] = f"new{random.integers(1000)}"
        rows.append((i, " ".join(words)))
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows)


def test_mix_reaches_targets(spark, sf001, odd_docs, no_docs):
    rows = queries.source_mix(spark, sf001).collect()
    sizes = {r.source_size: r.target for r in rows}
    assert sum(sizes.values()) == pytest.approx(sum(sizes), rel=1e-9)
    for size, target in sizes.items():
        own = [r for r in rows if r.source_size == size]
        assert target <= 3 * size
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own)
        assert all(r.taken <= 3 * r.size for r in own)
    weights = mixing.cyclic_weights(odd_docs)
    assert {(r.source, r.weight) for r in weights.collect()} == {("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 1.0), (None, 2.0)}
    mixed = mixing.mix(odd_docs, weights)
    assert mixed.columns == odd_docs.columns
    assert mixing.mixing_report(odd_docs, weights).count() == len(ODD_ROWS)
    assert mixing.mix(no_docs, mixing.cyclic_weights(no_docs)).count() == 0


def test_water_filling_redistributes(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 1.0), ("c", 1000, 1.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in mixing.water_fill(sources, 3.0).collect()}
    assert targets == {"a": 30.0, "b": 300.0, "c": 780.0}


def test_shards(spark, odd_docs, no_docs):
    rows = sharding.shard_report(odd_docs.unionByName(odd_docs), 4).collect()
    assert len(rows) == 2 * len(ODD_ROWS)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == [*range(len(slots))]
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    texts = dict(r[:2] for r in ODD_ROWS)
    assert all((r.size, r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 1, crc32((texts[r.doc_id] or "").encode())) for r in rows)
    assert sharding.shard_report(no_docs, 4).count() == 0


def test_shards_move_only_to_the_new_one():
    keys = np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64)
    before, after = sharding.jump_hash(keys, 16), sharding.jump_hash(keys, 17)
    moved = before != after
    assert set(after[moved]) == {16} and 0.04 < moved.mean() < 0.08
    assert np.bincount(before).min() > 0.85 * len(keys) / 16


def test_languages_held_out(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in queries.document_languages(spark, sf001).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in held)


def test_languages_of_odd_rows(spark, odd_docs):
    labelled = spark.createDataFrame([("aaa bbb", "x"), ("ccc ddd", "y"), (None, "y"), ("eee", None)], "text string, lang string")
    docs = spark.createDataFrame([(1, "Bbb, aaa!"), (2, "ddd"), (3, None), (4, "123 …")], "id int, text string")
    found = {r.id: r._language.lang for r in langid.identify(docs, langid.language_profiles(labelled)).collect()}
    assert found == {1: "x", 2: "y", 3: "und", 4: "und"}
    assert {r._language.lang for r in langid.identify(docs, langid.language_profiles(labelled.limit(0))).collect()} == {"und"}


def test_documents_with_letters_stay_without_any_label(spark):
    """Made-up documents: only those without letters go, whether or not others have a label to learn from."""
    rows = [(1, "aaa bbb", None), (2, "ccc", None), (3, None, None), (4, "123 …", "x"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {tuple(r) for r in corpus_pipeline.identify_languages(spark, docs, "").collect()} == set(rows[:2])
    docs = docs.union(spark.createDataFrame([(6, "aaa ddd", "und"), (7, "ccc ccc", "y")], docs.schema))
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.identify_languages(spark, docs, "").collect()} == {(1, None), (2, "y"), (6, "und"), (7, "y")}


def test_byte_bpe_equals_whole_texts(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(bytebpe, "CHUNK_CHARS", 32_768)
    ranks = queries.vocabulary("byte_bpe_50k.tiktoken")
    encoder: tiktoken.Encoding = bytebpe.encoding(ranks)
    long = [(20, LONG * 8), (21, "\n \n" * 30_000), (22, "x" * 70_000), (23, "it's  12 …\n\n" * 9_000)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(long, "doc_id long, text string"))
    texts = dict([*(r[:2] for r in ODD_ROWS), *long])
    rows = bytebpe.round_trip(docs, ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = encoder.encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert bytebpe.round_trip(no_docs, ranks).count() == 0


def test_token_files_round_trip(spark, odd_docs, tmp_path):
    content = queries.vocabulary("word_bpe_49k.json").decode()
    path = f"{tmp_path}/ids"
    tokenfiles.write_shards(odd_docs, path, content, end_id=2)
    rows = {r.doc_id: r for r in tokenfiles.read_by_key(spark, path, odd_docs).collect()}
    assert not tokenfiles.read_by_key(spark, path, spark.range(500, 600).withColumnRenamed("id", "doc_id")).collect()
    encoder, start = Tokenizer.from_str(content), 0
    for key, text, *_ in ODD_ROWS:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        assert rows[key][1:] == (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert any(p.suffix == ".txt" for p in Path(path).iterdir())


def test_added_tokens_count_only_as_written():
    """Texts made up for this test: only the exact end mark is a token of its own."""
    content = queries.vocabulary("word_bpe_49k.json").decode()
    encoder = Tokenizer.from_str(content)
    texts = ["<|ENDOFTEXT|>!", "A <|endoftext|> b", "x<|EndOfText|>", "plain", None]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in tokenfiles.packed_ids(texts, content, "<u4")]
    assert found == [encoder.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(3).integers(-(2**62), 2**62, 5000))
    sizes, bits = tokenfiles.build_hash(keys)
    assert sorted(tokenfiles.slots_of(keys, sizes, bits)) == [*range(len(keys))]


def test_forward_recursion_equals_all_paths():
    random = np.random.default_rng(5)
    start, move = random.dirichlet([1, 1]), random.dirichlet([1, 1], 2)
    gain = random.uniform(0.5, 2, (hmm.END + 1, 2))
    sequence = random.integers(0, 50, 150)
    state = start
    for c in sequence:
        state = (state @ move) * gain[c]
    offsets = np.array([0, 150, 150 + 3])
    found = hmm.text_gains(np.append(sequence, [1, 2, 3]), offsets, start, move, gain)
    assert found[0] == pytest.approx(np.log10(state.sum()))


def test_language_model_scores(spark, sf001):
    docs = {r.doc_id: (r.text or "") for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    words = {i: ["".join(c.lower() if c.isascii() else c for c in w.decode()) for w in t.encode().split()] for i, t in docs.items()}
    counts, train = {}, [i for i in docs if crc32(str(i).encode()) % 5 != 1]
    for i in train:
        for w in words[i]:
            counts[w] = counts.get(w, 0) + 1
    total, distinct = sum(counts.values()) + len(train), len(counts) + 1
    rows = queries.document_scores(spark, sf001).collect()
    assert len(rows) == len(docs)
    for r in rows:
        own = [counts.get(w, 0) for w in words[r.doc_id]] + [len(train)]
        assert (r.train_tokens, r.n_tokens, r.n_known) == (total, len(own), sum(c > 0 for c in own))
        assert r.base_score == pytest.approx(sum(np.log10((c + 0.5) / (total + 0.5 * (distinct + 1))) for c in own), rel=1e-9)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_on_odd_rows(odd_docs, no_docs):
    assert hmm.score_report(odd_docs).count() == len(ODD_ROWS)
    assert hmm.score_report(no_docs).count() == 0


def test_queries_run_on_the_odd_tables(spark, odd):
    documents = spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
    for query in (queries.near_duplicate_groups, queries.source_mix, queries.document_shards):
        assert query(spark, odd).count() == documents


def test_plain_words_go_straight_to_the_model(monkeypatch):
    vocabulary = {c: i for i, c in enumerate(["\x01", *"abcdefghijklmnopqrstuvwxyz", "é", "ab", "▁"])}
    sent = []
    encoded_together = tokenfiles._encoded_together
    monkeypatch.setattr(tokenfiles, "_encoded_together", lambda e, words, kind: sent.extend(words) or encoded_together(e, words, kind))
    for splitter, expected in ((pre_tokenizers.WhitespaceSplit(), {"é"}), (pre_tokenizers.Metaspace(), {"é", "ab", "cab"})):
        encoder = Tokenizer(models.BPE(vocabulary, [("a", "b")]))
        encoder.normalizer, encoder.pre_tokenizer = normalizers.Lowercase(), splitter
        sent.clear()
        found = tokenfiles._encoded(encoder, ["ab", "cab", "é"], "<u2")
        assert set(sent) == expected
        assert all(np.frombuffer(ids, "<u2").tolist() == encoder.encode(w).ids for w, ids in found.items())
