"""Operations on texts against plain versions of themselves. All texts are made up for the tests."""

import base64
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm import byte_pairs, language_model, languages, near_texts, packing, repeated_words, repeats, wavelet
from salesmart.llm.repeated_bytes import remove_repeated_bytes
from salesmart.llm.repeated_words import remove_repeated_words
from salesmart.llm.tokens import tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, lang string, score string, n_words string, start string"


def stored(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rows(spark, texts):
    """Documents with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, None, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Odd texts: null, empty, blank, repeated, near copies, shared passages, one long word and one long text."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(150)]
    word = lambda n: draw.choices(vocabulary, k=n)
    base, passage = word(120), word(45)
    near = [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(5, 115, 10)]
    shared = [" ".join([*word(30), *passage, *word(draw.randint(0, 30))]) for _ in range(8)]
    odd = [None, "", " \n\t ", "one two", "one two", "a " * 400, "x" * 3000, "don't  stop 12 ½ “no” 😀\n", "ΑΣ ÉCOLE İ"]
    return [*odd, " ".join(base), " ".join(base), *near, *shared, " ".join(word(20_000))]


def test_byte_pairs_match_the_library_and_decode(spark, texts):
    ranks = stored("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode(rows(spark, texts), ranks)
    found = {row.doc_id: row for row in byte_pairs.decode(encoded, ranks).collect()}
    table = {line.split()[0]: int(line.split()[1]) for line in open(ranks, "rb")}
    library = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks={base64.b64decode(k): v for k, v in table.items()}, special_tokens={}
    )
    for i, text in enumerate(texts):
        assert found[i].ids == library.encode_ordinary(text or "")
        assert bytes(found[i].text) == (text or "").encode()
        assert found[i].offsets == np.cumsum([0, *(len(library.decode_single_token_bytes(t)) for t in found[i].ids)])[:-1].tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokenizers_match_the_library(name):
    draw = random.Random(1)
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", "　", "é", "中", "12", "½", ".", "!", "\x1c", "😀", "Σ", "İ", "é", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(3000)]
    library = Tokenizer.from_file(stored(name))
    library.encode_special_tokens = True
    own = tokenizer(open(stored(name), encoding="utf-8").read())
    want = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(texts)] == want


def test_packing_places_every_piece_once_without_gaps(spark, texts):
    pieces = packing.pack(packing.token_pieces(rows(spark, texts), stored("byte_bpe_50k.json"), 256).drop("ids"), 256)
    placed = pieces.collect()
    by_doc, by_sequence = {}, {}
    for row in placed:
        by_doc.setdefault(row.doc_id, []).append((row.start, row.length, row.doc_tokens))
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert set(by_doc) == set(range(len(texts)))
    for parts in by_doc.values():
        assert sum(n for _, n, _ in parts) == parts[0][2]
    for parts in [*by_sequence.values(), *([x[:2] for x in doc] for doc in by_doc.values())]:
        end = 0
        for start, n in sorted(parts):
            assert start == end
            end += n
    assert max(sum(n for _, n in parts) for parts in by_sequence.values()) <= 256
    assert len(by_sequence) <= sum(row.length for row in placed) / 256 * 1.05 + 1


def test_the_fullest_multiset_is_found():
    draw = random.Random(2)
    for _ in range(50):
        counts = {draw.randint(1, 40): draw.randint(1, 3) for _ in range(5)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        used = packing.fullest(counts, 60)
        assert sum(k * n for k, n in used.items()) == max(s for s in sums if s <= 60)
        assert all(n <= counts[k] for k, n in used.items())


def test_wavelet_matrix_answers_like_an_array():
    ids = np.random.default_rng(3).integers(0, 300, 5000).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.of(ids)
    assert (matrix.values() == ids).all() and [matrix.access(i) for i in range(0, 5000, 97)] == ids[::97].tolist()
    places = np.flatnonzero(ids == ids[7])
    assert matrix.count(int(ids[7]), 100, 4000) == ((places >= 100) & (places < 4000)).sum()
    assert [matrix.select(int(ids[7]), n) for n in range(len(places))] == places.tolist()
    assert matrix.count(5000) == 0 and wavelet.WaveletMatrix.of(ids[:0]).values().size == 0
    with pytest.raises(IndexError):
        matrix.select(int(ids[7]), len(places))


def test_token_shards_read_back_in_order(spark, texts, tmp_path):
    folder = f"file://{tmp_path}/shards"
    files = wavelet.write_shards(rows(spark, texts), stored("word_bpe_49k.json"), folder, shard_tokens=500)
    assert files.count() > 1
    library, start = Tokenizer.from_file(stored("word_bpe_49k.json")), 0
    for row, text in zip(wavelet.read_shards(spark, folder).orderBy("start").collect(), texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def repeated(units, window):
    """Marks the units of each text within windows that start earlier, by looking at every window."""
    seen, marks = set(), []
    for text in units:
        gone = [False] * len(text)
        for i in range(len(text) - window + 1):
            key = tuple(text[i : i + window])
            if key in seen:
                gone[i : i + window] = [True] * window
            seen.add(key)
        marks.append(gone)
    return marks


@pytest.mark.parametrize("largest", [20_000, 2])
def test_repeated_passages_go(spark, texts, largest, monkeypatch):
    monkeypatch.setattr(repeats, "LARGEST_GROUP", largest)
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    found = {row.doc_id: row for row in remove_repeated_words(rows(spark, texts)).collect()}
    for i, gone in enumerate(repeated(words, 20)):
        kept = [word for word, out in zip(words[i], gone, strict=True) if not out]
        assert (found[i].n_words, found[i].n_removed) == (len(words[i]), sum(gone))
        assert re.findall(r"[^\x20\x09-\x0D]+", found[i].text or "") == kept
        assert sum(gone) or found[i].text == texts[i]
        assert found[i].score == "x"
    data = [(text or "").encode() for text in texts]
    found = {row.doc_id: row for row in remove_repeated_bytes(rows(spark, texts)).collect()}
    for i, gone in enumerate(repeated(data, 100)):
        assert bytes(found[i].data) == bytes(byte for byte, out in zip(data[i], gone, strict=True) if not out)


def test_equal_segments_are_combined_before_the_shuffle():
    anchor = np.array([5, 5, 5, 5, 9, 5], np.uint64)
    content = np.array([1, 1, 1, 2, 1, 1], np.uint64)
    ids, place = np.array([4, 3, 3, 3, 3, 3]), np.array([0, 7, 9, 9, 9, 7])
    # The first one is in document 3 at place 7, and a repeated row has it again.
    assert repeats.copies_within(anchor, content, ids, place).tolist() == [True, False, True, False, False, False]
    assert not len(repeats.copies_within(*(x[:0] for x in (anchor, content, ids, place))))


def test_near_duplicates_are_all_pairs_above_the_threshold(spark, texts, monkeypatch):
    monkeypatch.setattr(near_texts, "TILE_ROWS", 4)  # so that a group spans several tiles
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    links = {
        i: [j for j in range(len(sets)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
        for i in range(len(sets))
    }
    found = {row.doc_id: row for row in near_texts.near_duplicates(rows(spark, texts), recall=0.9999).collect()}
    assert {i: row.n_links for i, row in found.items()} == {i: len(x) for i, x in links.items()}
    for i, row in found.items():
        assert row.kept == (row.class_id == i) and all(found[j].class_id == row.class_id for j in links[i])


def test_language_model_sums_to_one_and_counts_right(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_CHARACTERS", 20)  # several buckets, and frequent words spread
    texts = ["A b c a b d a b", "b a a c", None, "x y a b"]
    model = language_model.train(rows(spark, texts))
    every = pa.record_batch([pa.array(["a b c d x y unseen"])], names=["text"])
    tokens, _, _ = language_model.tokens_of(every)
    for before in [*tokens, language_model.START]:
        chances, _ = model.score(tokens, np.full(len(tokens), before))
        assert abs((10**chances).sum() - 1) < 1e-9
    split = [[*(text or "").lower().split(), "END"] for text in texts]
    counts = Counter(word for text in split for word in text)
    total, distinct = sum(counts.values()), len(counts)
    for row in language_model.score(rows(spark, texts), model).collect():
        base = sum(log10((counts[word] + 0.1) / (total + 0.1 * (distinct + 1))) for word in split[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(split[row.doc_id]), len(split[row.doc_id]), total)
        assert abs(row.base_score - base) < 1e-9


def plain_chance(grams, context, word):
    """Probability of a word by counts of n-grams of each length, the longest first."""
    counts = grams[0]
    seen = {gram: n for gram, n in counts.items() if gram[:-1] == context}
    kinds = [sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)]
    discounts = language_model._discounts(np.array(kinds))
    off = lambda n: discounts[min(n, 3)]
    if len(grams) == 1:
        below = 1 / (len(counts) + 1)
    else:
        below = plain_chance(grams[1:], context[1:], word)
    if not seen:
        return below
    n, total = seen.get((*context, word), 0), sum(seen.values())
    return (n - off(n) + sum(map(off, seen.values())) * below) / total


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_tells_words_from_all_words_of_its_order(spark, order, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_CHARACTERS", 200)
    draw = random.Random(9)
    texts = [" ".join(draw.choices("abcdefgh", range(1, 9), k=draw.randint(0, 30))) for _ in range(60)]
    split = [["START"] * (order - 1) + text.split() + ["END"] for text in texts]
    grams = [Counter(tuple(text[i : i + order]) for text in split for i in range(len(text) - order + 1))]
    while len(grams) < order:
        shorter = Counter()
        for gram, n in grams[-1].items():
            shorter[gram[1:]] += n if gram[1] == "START" else 1
        grams.append(shorter)
    model = language_model.train(rows(spark, texts), order)
    for row in language_model.score(rows(spark, texts[:20]), model).collect():
        text = split[row.doc_id]
        chances = [plain_chance(grams, tuple(text[i - order + 1 : i]), text[i]) for i in range(order - 1, len(text))]
        assert abs(row.score - sum(map(log10, chances))) < 1e-6


def test_language_model_beats_single_words_on_held_out_texts(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_model.train(documents.where("doc_id % 5 <> 0"))
    scored = language_model.score(documents.where("doc_id % 5 = 0"), model)
    score, base = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_languages_on_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 1
    told = languages.tell_languages(documents.where(held_out), languages.learn(documents.where(~held_out)))
    assert told.where("lang = lang_pred").count() > 0.97 * told.count()


def test_texts_without_letters_have_no_language(spark, texts):
    teller = languages.learn(rows(spark, ["some words", "des mots"]).withColumn("lang", F.col("doc_id").cast("string")))
    found = {row.doc_id: row for row in languages.tell_languages(rows(spark, texts), teller).collect()}
    for i, text in enumerate(texts):
        assert (found[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= found[i].score <= 1
    assert languages.in_known_languages(rows(spark, texts), teller).count() == len(texts) - 3


def test_unlabelled_documents_stay(spark, texts):
    documents = rows(spark, texts)
    kept = corpus_pipeline.keep_languages(spark, documents, "").select("doc_id").collect()
    assert {row.doc_id for row in kept} == {i for i, text in enumerate(texts) if any(c.isalpha() for c in text or "")}


def test_repeated_rows_of_a_document_are_kept_once(spark):
    documents = rows(spark, ["one text", "another text", "one text"])
    documents = documents.union(documents).union(documents.withColumn("doc_id", F.lit(None).cast("long")))
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, documents, "").select("doc_id").collect()
    assert Counter(row.doc_id for row in kept) == {0: 1, 1: 1, None: 3}


def test_empty_tables_and_null_ids(spark, tmp_path):
    ranks, definition = stored("byte_bpe_50k.tiktoken"), stored("byte_bpe_50k.json")
    steps = [
        lambda d: byte_pairs.decode(byte_pairs.encode(d, ranks), ranks),
        lambda d: packing.pack(packing.token_pieces(d, definition)),
        lambda d: language_model.score(d, language_model.train(d)),
        lambda d: languages.tell_languages(d, languages.learn(d)),
        remove_repeated_words,
        remove_repeated_bytes,
        near_texts.near_duplicates,
    ]
    nulls = spark.createDataFrame([(None, "some text"), (None, None), (1, "some text"), (1, "some text")], "doc_id long, text string")
    nulls = nulls.withColumn("lang", F.lit(None).cast("string"))
    for step in steps:
        assert step(nulls.limit(0)).count() == 0
        assert step(nulls).count() == 4
    text = remove_repeated_words(nulls).where("text is not null")
    assert {hashlib.md5(row.text.encode()).hexdigest() for row in text.collect()} == {hashlib.md5(b"some text").hexdigest()}


def test_different_texts_under_one_id_keep_what_is_their_own(spark):
    first, other = (" ".join(f"{word}{i}" for i in range(60)) for word in ("a", "b"))
    documents = spark.createDataFrame([(0, first), (7, first), (7, other), (8, None)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, documents, "")
    assert sorted(row.text or "" for row in kept.collect()) == ["", first, other]
    left = remove_repeated_words(documents).collect()
    assert sorted((row.doc_id, row.text, row.n_removed) for row in left if row.text is not None) == [(0, first, 0), (7, "", 60), (7, other, 0)]
    left = {(row.doc_id, row.n_bytes, row.n_removed) for row in remove_repeated_bytes(documents).collect()}
    assert left == {(0, len(first), 0), (7, len(first), len(first)), (7, len(other), 0), (8, 0, 0)}


def test_the_pipeline_from_end_to_end(spark, tmp_path):
    """Every stage has something to do, and the columns clash with those of results."""
    own = [" ".join(f"w{i}x{n}" for i in range(100)) for n in range(6)]
    passage = " ".join(f"same{i}" for i in range(40))
    texts = [None, "", "123 456", own[0], own[0] + " more", own[1] + " " + passage, own[2] + " " + passage, own[3], passage]
    folder = str(tmp_path)
    table = [(i, text, None if i % 2 else "xx", len(text or ""), 5, i) for i, text in enumerate(texts)]
    table += [(7, own[4], "xx", 5, 5, 9), table[7]]
    schema = "doc_id long, text string, lang string, n_chars int, n_words int, offset int"
    spark.createDataFrame(table, schema).write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == before and docs.where("n_words != 5").isEmpty()
        kept.append(Counter(row.doc_id for row in docs.collect()))
    assert kept[0] == {3: 1, 4: 1, 5: 1, 6: 1, 7: 3, 8: 1} and docs.where("lang is null").isEmpty()
    assert kept[1] == {3: 1, 5: 1, 6: 1, 7: 2, 8: 1}
    assert kept[2] == {3: 1, 5: 1, 6: 1, 7: 2}
    assert {row.text.strip() for row in docs.collect()} == {own[0], own[1] + " " + passage, own[2], own[3], own[4]}
    packed = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed.collect()} == {3, 5, 6, 7}
    empty = f"{folder}/empty"
    spark.createDataFrame([], schema).write.parquet(f"{empty}/documents.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_an_automaton_takes_little_memory():
    draw = np.random.default_rng(3)
    symbols = draw.integers(0, 5000, repeated_words.WORDS_AT_ONCE).astype(np.uint64)
    bounds = np.arange(0, len(symbols) + 1, 32)
    docs = np.arange(len(bounds) - 1)
    tracemalloc.start()
    repeated_words.earlier_windows(symbols, bounds, docs, docs * 0, 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20


def test_cutting_texts_into_pieces_takes_little_memory():
    texts = ["it's a text made up for this test " * 30] * 1000
    byte_pairs.split(texts[:1])
    tracemalloc.start()
    byte_pairs.split(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * sum(map(len, texts))
