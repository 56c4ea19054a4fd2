"""The ready-made runs over a small table of documents, against plain versions and with their column types."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from salesmart.llm import queries

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENGLISH = "the of and to in is that it was for on are with they this have from one had word but not what all were".split()
GERMAN = "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat".split()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts by doc_id: random words, passages that return elsewhere, and odd ones."""
    draw = random.Random(5)
    found = {i: " ".join(draw.choices(GERMAN if i % 3 == 0 else ENGLISH, k=draw.randint(30, 90))) for i in range(60)}
    found[61] = found[7] + "\n\tAnd then " + found[11][:150]
    found[62] = "again and again " * 60
    found |= {63: None, 64: "", 65: " \n ", 66: "Füße 'll  ÇA va?\x0b 123 😀 <|endoftext|>", 67: found[9]}
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, None if text is None else "de" if i % 3 == 0 else "en") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{target}/documents.parquet")
    return target


def sha(data):
    return hashlib.sha256(data).hexdigest()


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(found, types):
    """The rows of a result by doc_id, once its columns have the types expected."""
    assert dict(found.dtypes).items() >= dict(pair.split() for pair in types.split(", ")).items()
    rows = found.select([pair.split()[0] for pair in types.split(", ")]).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def library_ids(name, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library.encode_special_tokens = True
    return {i: [*library.encode(text or "", add_special_tokens=False).ids, 1] for i, text in texts.items()}


def test_byte_pairs(spark, folder, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    ids = {i: library.encode_ordinary(text or "") for i, text in texts.items()}
    found = by_id(queries.byte_pair_round_trip(spark, folder), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    assert found == {i: (len(x), sha(" ".join(map(str, x)).encode()), sha((texts[i] or "").encode())) for i, x in ids.items()}


def test_packed_pieces_hold_the_ids_of_their_documents(spark, folder, texts):
    ids = library_ids("byte_bpe_50k.json", texts)
    rows = queries.packed_sequences(spark, folder).collect()
    documents, sequences = {i: [] for i in texts}, {}
    for row in rows:
        piece = ids[row.doc_id][row.start : row.start + row.length]
        assert (row.length, row.ids_crc32, row.doc_tokens) == (len(piece), crc(piece), len(ids[row.doc_id]))
        documents[row.doc_id].append((row.start, row.length))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts, size in [*((x, len(ids[i])) for i, x in documents.items()), *((x, None) for x in sequences.values())]:
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
        assert end == size or (size is None and end <= 2048)


def test_token_shards(spark, folder, texts):
    found = by_id(queries.token_shards(spark, folder), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    start = 0
    for i, ids in sorted(library_ids("word_bpe_49k.json", texts).items()):
        assert found.pop(i) == (start, len(ids), crc(ids))
        start += len(ids)
    assert not found


def without_repeats(texts, units, window):
    """For each text, which of its units no window covers that also starts earlier."""
    seen, kept = set(), {}
    for i in sorted(texts):
        row = units(texts[i])
        keep = [True] * len(row)
        for at in range(len(row) - window + 1):
            here = tuple(row[at : at + window])
            if here in seen:
                keep[at : at + window] = [False] * window
            seen.add(here)
        kept[i] = row, keep
    return kept


def test_repeated_words(spark, folder, texts):
    found = by_id(queries.without_repeated_words(spark, folder), "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")
    for i, (row, keep) in without_repeats(texts, words, 20).items():
        left = " ".join(word for word, stays in zip(row, keep, strict=True) if stays)
        assert found.pop(i) == (len(row), keep.count(False), sha(left.encode())), i
    assert not found


def test_repeated_bytes(spark, folder, texts):
    types = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    found = by_id(queries.without_repeated_bytes(spark, folder), types)
    for i, (row, keep) in without_repeats(texts, lambda text: (text or "").encode(), 100).items():
        spans = sum(not stays and (at == 0 or keep[at - 1]) for at, stays in enumerate(keep))
        left = bytes(byte for byte, stays in zip(row, keep, strict=True) if stays)
        assert found.pop(i) == (len(row), keep.count(False), spans, sha(left)), i
    assert not found


def test_likelihood_counts(spark, folder, texts):
    types = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    found = by_id(queries.text_likelihood(spark, folder), types)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*words((text or "").translate(lower)), None] for i, text in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(token for i, row in tokens.items() if not held_out[i] for token in row)
    n = counts.total()
    for i, row in tokens.items():
        base = sum(math.log10((counts[token] + 0.1) / (n + 0.1 * (len(counts) + 1))) for token in row)
        *known, base_score, score = found.pop(i)
        assert known == [held_out[i], len(row), sum(token in counts for token in row), n]
        assert base_score == pytest.approx(base) and score < 0
    assert not found


def test_languages(spark, folder, texts):
    found = by_id(queries.text_languages(spark, folder), "doc_id bigint, held_out boolean, lang_pred string, score double")
    assert set(found) == set(texts)
    for i, (held_out, lang, score) in found.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= score <= 1
        if i < 60:
            assert lang == ("de" if i % 3 == 0 else "en")
    assert {found[i][1] for i in (63, 64, 65)} == {"und"}
