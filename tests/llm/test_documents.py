"""Operators on documents against plain Python versions, on made-up texts."""

import collections
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import language_id, mixing, near_dedup, ngram_lm, pieces, quality, token_records
from ledgerflow.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
ODD = [None, "", " \n\t", "one", "Two words", "two WORDS", "é ü 漢字 🙂", "x " * 3000, "a b c d e f g h\n" * 4, "<|endoftext|> it's 5,5"]
SCHEMA = "doc_id long, text string, lang string, source string, id string, n int"


@pytest.fixture(scope="module")
def made_up():
    """Texts of invented syllables; near copies of one base, some too far from
    it and from each other; odd texts; a repeated row."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["the", "an", "ti", "ou", "re", "sh", "ble"]) for _ in range(rng.randint(1, 3)))
    base = [word() for _ in range(120)]
    texts = [" ".join(word() for _ in range(rng.randint(3, 90))) for _ in range(60)]
    for edits in [0, 0, 1, 2, 3, 4, 5, 6, 7, 8] * 4:
        copy = list(base)
        for at in rng.sample(range(len(copy)), edits):
            copy[at] = word() + "x"
        texts.append(" ".join(copy))
    texts += ODD
    rows = [(100 - k if k < 50 else k + 100, t, [None, "en", "de"][k % 3], [None, "a", "b", "c"][k % 4], "clash", k)
            for k, t in enumerate(texts)]
    return rows + rows[-3:-2]


@pytest.fixture(scope="module")
def docs(spark, made_up):
    return spark.createDataFrame(made_up, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = WORDS(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def components(sets, linked):
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and linked(sets[a], sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("block", [500, 7])
def test_near_duplicates_equal_all_pairs(docs, made_up, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block)
    sets = {row[0]: shingles(row[1]) for row in made_up}
    expected = components(sets, lambda a, b: bool(a & b) and 100 * len(a & b) >= 75 * len(a | b))
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == len(made_up)
    for row in found:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), expected[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id)


def test_blocks_of_a_cluster_find_its_links():
    import pyarrow as pa

    words = [f"w{k}" for k in range(100)]
    texts = [" ".join(words), " ".join(words[:95]), " ".join(words[50:] + ["z"] * 50), " ".join(words[3:])]
    for blocks, links in (([0, 0, 0, 0], {(1, 2), (1, 4)}), ([0, 1, 1, 1], {(1, 2), (1, 4)})):
        table = pa.table({"id": [1, 2, 3, 4], "block": blocks, "text": texts, "a": [0] * 4, "b": [max(blocks)] * 4})
        found = near_dedup._compare_blocks(table).to_pydict()
        assert set(zip(found["a"], found["b"])) == links


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20, 40)] + [(5, k) for k in range(50, 60)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 20 for k in range(20, 41)} | {k: 5 for k in [5, *range(50, 60)]}


def test_components_of_random_links_with_hubs(spark):
    rng = random.Random(6)
    links = [(500, k) for k in range(100, 180)] + [(k, 90) for k in range(170, 260)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)]
    group = {k: k for link in links for k in link}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {k: low if g == high else g for k, g in group.items()}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    alone = {a for a, b in links if a == b} - {k for a, b in links if a != b for k in (a, b)}
    assert len(found) == len(group) - len(alone)
    assert all(group[r.node] == r.component for r in found)


def test_quality_counts(docs, made_up):
    found = {r.doc_id: r for r in quality.measure_quality(docs).collect()}
    for doc_id, text, *_ in made_up:
        words, places, text = WORDS(text or ""), collections.defaultdict(list), text or ""
        for k in range(len(words) - 7):
            places[tuple(words[k:k + 8])].append(k)
        repeated = {j for p in places.values() if len(p) > 1 for k in p for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if WORDS(x)]
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_quality_rejects_unusual_characters(spark):
    plain = "the cat sat on the mat and it was warm in the sun so he went to see who had come by "
    rows = [(k, f"{plain}{k} " + " ".join(f"{w}{k}" for w in plain.split()) + " " + " ".join(f"{w}x{k}" for w in plain.split()), "en")
            for k in range(30)]
    noisy = rows[0][1].upper().replace(" ", "!! ")
    found = quality.measure_quality(spark.createDataFrame(rows + [(99, noisy, "en")], "doc_id long, text string, lang string"))
    assert {r.doc_id for r in found.where("kept").collect()} == set(range(30))


def test_mix_meets_its_targets(spark, docs, made_up):
    rows = mixing.mix_plan(docs).collect()
    again = mixing.mix_plan(docs.repartition(5)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again)) and len(rows) == len(made_up)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    many = spark.range(20000).selectExpr("id as doc_id", "repeat('w ', 1 + id % 9) text", "concat('s', id % 7 * id % 5) source")
    mixed = mixing.mix_plan(many).groupBy("source_size", "target").sum("taken").collect()
    total = sum(r.source_size for r in mixed)
    assert abs(sum(r.target for r in mixed) - 1.5 * total) < 1
    assert all(abs(r["sum(taken)"] - r.target) <= 9 for r in mixed)
    assert mixing.mix(docs).columns == docs.columns


def test_levels_share_out_what_is_above_a_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 500)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 3765 words: a and null reach their caps of 20 and 1000; b and c share the rest 1 : 2.
    assert found == {"a": 20.0, None: 1000.0, "b": pytest.approx(915), "c": pytest.approx(1830)}


def test_languages(spark, docs):
    rng = random.Random(1)
    parts = {"en": ["the", "th", "ing", "wh"], "de": ["sch", "ung", "ein", "ü"], "ru": ["что", "ов", "ни"]}
    text = lambda lang, n: " ".join("".join(rng.choice(parts[lang]) for _ in range(2)) for _ in range(n))
    labelled = [(text(lang, 40), lang) for lang in parts for _ in range(30)]
    model = language_id.learn_languages(spark.createDataFrame(labelled, "text string, lang string"))
    mixed = text("en", 30) + " " + text("de", 50)
    rows = [(1, text("en", 30)), (2, text("ru", 3)), (3, mixed), (4, None), (5, "12 !!")]
    found = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [found[k].lang_pred for k in range(1, 6)] == ["en", "ru", "de", "und", "und"]
    assert [s.lang for s in found[3].spans] == ["en", "de"] and found[3].spans[-1].end == len(mixed)
    assert language_id.identify_languages(docs, model).count() == docs.count()


def test_best_paths_equal_a_full_search():
    rng = np.random.default_rng(3)
    lengths = rng.integers(0, 30, 80)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    scores = rng.normal(0, 3, (bounds[-1], 3)).astype(np.float32)
    whole = language_id._search(scores, np.concatenate([[0], np.cumsum(lengths[lengths > 0])]), 9.0)
    assert (language_id.best_paths(scores, bounds, 9.0) == whole).all()


def test_language_model_scores(docs, made_up):
    training = language_id.held_out(docs["doc_id"], 7)
    rows = ngram_lm.score_texts(docs, ~training).collect()
    counts, texts = collections.Counter(), {}
    for doc_id, text, *_ in made_up:
        texts[doc_id] = WORDS(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
        if zlib.crc32(str(doc_id).encode()) % 7 != 2:
            counts.update(texts[doc_id])
    below = np.log10(counts.total() + len(counts) + 1)
    assert len(rows) >= len(texts)
    for row in rows:
        tokens = texts[row.doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(tokens), counts.total()) and row.score < 0
        if row.doc_id != made_up[-1][0]:
            assert row.n_known == sum(counts[t] > 0 for t in tokens)
            assert row.base_score == pytest.approx(sum(np.log10(counts[t] + 1) - below for t in tokens))


def test_common_words_have_any_length(spark):
    words = spark.createDataFrame([("de", ["und", "Geschwindigkeit", "Geschwindigkeit"])], "lang string, words array<string>")
    assert [tuple(r) for r in quality.common_words(words).collect()] == [("de", ["Geschwindigkeit", "und"])]


def test_scores_equal_plain_counts_of_words_and_pairs(spark, monkeypatch):
    weights = np.linspace(0.2, 0.9, ngram_lm.BUCKETS)
    monkeypatch.setattr(ngram_lm, "learn_weights", lambda *seen: weights)
    monkeypatch.setattr(ngram_lm, "BUCKET_TOKENS", 300)
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randrange(9))) for _ in range(300)] + ["A new b", None, ""]
    docs = spark.createDataFrame([(k, t, k < 250) for k, t in enumerate(texts)], "doc_id long, text string, use boolean")
    found = {r.doc_id: r for r in ngram_lm.score_texts(docs.repartition(3), docs["use"]).collect()}
    tokens = [[*(t or "").lower().split(), "END"] for t in texts]
    words = collections.Counter(t for its in tokens[:250] for t in its)
    pairs = collections.Counter(p for its in tokens[:250] for p in zip(["START", *its], its))
    before = words + collections.Counter({"START": 250})
    below = words.total() + len(words) + 1
    for k, its in enumerate(tokens):
        score = 0.0
        for first, word in zip(["START", *its], its):
            weight = weights[int(np.log2(before[first]))] if before[first] else 0.0
            score += np.log10(weight * pairs[first, word] / max(before[first], 1) + (1 - weight) * (words[word] + 1) / below)
        assert found[k].score == pytest.approx(score)
        assert found[k].base_score == pytest.approx(sum(np.log10((words[t] + 1) / below) for t in its))


def test_weights_follow_held_out_tokens():
    # In bucket 2, pairs explain 3 of 10 tokens; in bucket 5 all of them.
    weights = ngram_lm.learn_weights(np.array([2, 2, 5]), np.array([7000, 3000, 9000]), np.array([0, 1e6, 1e6]))
    assert weights[2] == pytest.approx(0.3, abs=0.01) and weights[5] > 0.99 and weights[9] == 0.5


def test_pairs_make_held_out_texts_likelier(spark):
    rng = random.Random(4)
    after = {w: rng.choices("abcdefghijklmnop", k=3) for w in "abcdefghijklmnop"}
    texts = []
    for _ in range(400):
        its = [rng.choice("abcdefghijklmnop")]
        while len(its) < 30:
            its.append(rng.choice(after[its[-1]]))
        texts.append(" ".join(its))
    docs = spark.createDataFrame([(k, t, k % 4 > 0) for k, t in enumerate(texts)], "doc_id long, text string, use boolean")
    held_out = [r for r in ngram_lm.score_texts(docs, docs["use"]).collect() if r.doc_id % 4 == 0]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)


def test_continuations_add_up_to_one():
    """Counts after one context: three known words, and all unseen ones as one event."""
    n, pair = np.array([5, 3, 1, 0]), np.array([4, 1, 0, 0])
    base = (n + 1) / (n.sum() + 3 + 1)
    for context in (5, 0):
        chance = ngram_lm.mixed(base, np.full(4, context), pair / 5 / base * (context > 0), np.linspace(0.1, 0.9, ngram_lm.BUCKETS))
        assert chance.sum() == pytest.approx(1)


def test_rare_contexts_and_words_count_in_large_corpora(spark):
    # Made-up texts: a long one, and a short one that occurs once in training.
    rows = [(1, "ab cd " * 1_500_000, 1), (2, "quixotic zephyr", 1), (3, "quixotic zephyr", 0), (4, "zephotic quixyr", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    score = {r.doc_id: r.score for r in ngram_lm.score_texts(docs, docs["n"] == 1).collect()}
    assert score[2] == score[3] > score[4] + 1 and score[3] > -15


@pytest.fixture(scope="module")
def tokenizers_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_token_records(docs, made_up, tokenizers_dir, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    encode, at, expected = Tokenizer.from_file(file).encode, 0, []
    for doc_id, text, *_ in sorted(made_up, key=lambda r: (r[0], r[1] or "")):
        ids = encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_records.token_record_digests(docs, file).collect()), key=lambda r: r[1]) == expected


def test_records_detect_damage():
    payloads = [b"", b"a", b"abc", b"123456789", os.urandom(5000)]
    assert token_records.unframe(token_records.frame(payloads)) == payloads
    value = (0xE3069283 >> 15 | 0xE3069283 << 17) + token_records.MASK_DELTA & 0xFFFFFFFF  # the CRC-32C of 123456789
    assert token_records.masked_crc32c([b"123456789"]).tolist() == [value]
    damaged = bytearray(token_records.frame([b"some ids"])[0])
    damaged[14] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe([bytes(damaged)])


def test_pieces_equal_the_library(docs, made_up, tokenizers_dir):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    encode, texts = SentencePieceProcessor(model_file=file).encode, {r[0]: r[1] or "" for r in made_up}
    encoded = pieces.encode_pieces(docs, file).cache()
    assert all(row.ids == encode(texts[row.doc_id]) for row in encoded.collect())
    assert all(row.text == texts[row.doc_id] for row in pieces.decode_pieces(encoded, file).collect())


def test_unigram_pieces_take_the_best_path(tokenizers_dir, scratch):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    with open(os.path.join(tokenizers_dir, "piece_bpe_32k.model"), "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    rng = np.random.default_rng(2)
    for piece in model.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -5 - 10 * rng.random()
    file = os.path.join(scratch, "unigram.model")
    with open(file, "wb") as f:
        f.write(model.SerializeToString())
    texts = [t for t in ODD if t and len(t) < 100] + ["internationalisation of the unbelievable", "Zusammenhang"]
    assert [x.tolist() for x in pieces.PieceCodec(file).encode(texts)] == SentencePieceProcessor(model_file=file).encode(texts)


def test_empty_tables(nothing):
    assert near_dedup.near_duplicates(nothing).count() == 0
    assert quality.measure_quality(nothing).count() == 0
    assert mixing.mix_plan(nothing).count() == 0
    assert language_id.language_predictions(nothing).count() == 0
    assert ngram_lm.score_texts(nothing, nothing["n"] > 0).count() == 0


def test_counts_are_summed_in_little_memory():
    keys = [np.unique(np.random.default_rng(i).integers(0, 1 << 20, 50_000).astype(np.uint64)) for i in range(16)]
    asked = pa.table({"bucket": [0] * 16, "block": range(16), "use": [ngram_lm.TRAINING] * 16, "keys": [ngram_lm._to_bytes(k) for k in keys],
                      "n": [ngram_lm._to_bytes(np.full(len(k), 3, np.uint32)) for k in keys]})
    tracemalloc.start()
    answer = ngram_lm._answer(asked)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 65 * sum(map(len, keys))
    seen = collections.Counter(k for x in keys for k in x.tolist())
    assert ngram_lm._from_bytes(answer["counts"][5].as_py(), np.int64).tolist() == [3 * seen[k] for k in keys[5].tolist()]


def test_texts_are_dealt_into_blocks_without_copying_them_all(monkeypatch):
    monkeypatch.setattr(ngram_lm.TaskContext, "get", lambda: ngram_lm.TaskContext())
    monkeypatch.setattr(ngram_lm.TaskContext, "partitionId", lambda self: 3)
    texts = ["word " * 20_000 + str(i) for i in range(200)]
    batch = pa.RecordBatch.from_pydict({"id": range(200), "text": texts, "use": [i % 3 for i in range(200)]})
    before, most, ids = pa.total_allocated_bytes(), 0, []
    for row in ngram_lm._deal(iter([batch])):
        most = max(most, pa.total_allocated_bytes() - before)
        ids += row.column("ids")[0].as_py()
        assert len({i % 3 for i in ids[-len(row.column("ids")[0]):]} | {row.column("use")[0].as_py()}) == 1
    assert sorted(ids) == list(range(200))
    assert most < 3 * ngram_lm.BLOCK_BYTES
