import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest

from talentgrid.llm.encoding import TextEncoder, WordEncoder
from talentgrid.llm.packing import best_cuts, pack, possible_cuts
from talentgrid.llm.sequence_files import SequenceFile, read_documents, write_sequences
from talentgrid.llm.token_counts import count_tokens, read_cache
from tests.llm.rows import clashing, documents

END = 1


def tokenizer(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer()).encode(text or "", add_special_tokens=False).ids


def odd_texts():
    rng = random.Random(9)
    pieces = ["Hill.", "it's", "IT'S", "don't,", "<|endoftext|>", "<|ENDOFTEXT|>", "a<|startoftext|>b", "été", "İΣ", "x y", " ", "\x1c", "3.14,", "...", "!?", "中文。", "\U0001f600", "w).", "≠", "̸", "'", "s", "'s", "\x85"]
    texts = ["".join(rng.choice(pieces) + rng.choice([" ", "\n", "", "\t ", "  "]) for _ in range(30)) for _ in range(80)]
    return [None, "", " \n", "́", *texts, " ".join(rng.choice(pieces) for _ in range(9000))]


def test_word_encoder_equals_the_library():
    texts = odd_texts()
    want = [library_ids(t) for t in texts]
    for coder in (WordEncoder(tokenizer()), TextEncoder(tokenizer())):
        ids, counts = coder.encode(pa.array([t or "" for t in texts]))
        assert counts.tolist() == [len(w) for w in want]
        assert ids.tolist() == sum(want, [])


def test_word_encoder_forgets_rare_words_first(monkeypatch):
    monkeypatch.setattr("talentgrid.llm.encoding.REMEMBERED_WORDS", 100)
    coder, whole, asked = WordEncoder(tokenizer()), TextEncoder(tokenizer()), []
    model_ids = coder._model_ids
    monkeypatch.setattr(coder, "_model_ids", lambda word: asked.append(word) or model_ids(word))
    for i in range(30):
        text = " ".join(["often", *(f"rare{i}x{k}" for k in range(20))])
        assert np.array_equal(coder.encode(pa.array([text]))[0], whole.encode(pa.array([text]))[0])
        assert len(coder.slots) <= 100
    assert asked == ["often"]
    many = " ".join(f"word{i}" for i in range(300))
    assert np.array_equal(coder.encode(pa.array([many]))[0], whole.encode(pa.array([many]))[0])


def given_to_library(coder, monkeypatch):
    """A list that grows by every text that the encoder gives to the library."""
    library, given = coder.tokenizer, []

    class Counting:
        model = library.model

        def encode(self, text, **options):
            given.append(text)
            return library.encode(text, **options)

        def encode_batch(self, texts, **options):
            given.extend(texts)
            return library.encode_batch(texts, **options)

    monkeypatch.setattr(coder, "tokenizer", Counting())
    return given


def test_new_words_are_encoded_together(monkeypatch):
    coder, whole = WordEncoder(tokenizer()), TextEncoder(tokenizer())
    given = given_to_library(coder, monkeypatch)
    text = pa.array([" ".join(f"é{i}'s Große{i}" for i in range(1500))])
    assert np.array_equal(coder.encode(text)[0], whole.encode(text)[0])
    assert len(given) <= 2
    assert np.array_equal(coder.encode(text)[0], whole.encode(text)[0])
    assert len(given) <= 2


def test_a_large_vocabulary_is_learned_once(monkeypatch):
    coder = WordEncoder(tokenizer())
    given = given_to_library(coder, monkeypatch)
    groups = [pa.array([" ".join(f"é{i}" for i in range(first, first + 175_000))]) for first in (0, 175_000)]
    first = [coder.encode(group)[0] for group in groups]
    asked = len(given)
    assert all(np.array_equal(coder.encode(group)[0], ids) for group, ids in zip(groups, first, strict=True))
    assert len(given) == asked


def odd_documents(spark):
    return [(i * 3 % 101, t) for i, t in enumerate(odd_texts())]


def test_counts_come_from_the_cache(spark):
    cache = tempfile.mkdtemp(prefix="token-counts-") + "/cache"
    rows = odd_documents(spark)
    docs = clashing(documents(spark, [*rows, rows[7]]))
    for _ in range(2):
        got = sorted(tuple(r) for r in count_tokens(docs, tokenizer(), cache, by_word=True).collect())
        assert got == sorted((i, len((t or "").encode()), len(library_ids(t))) for i, t in [*rows, rows[7]])
    digests = [r["digest"] for r in read_cache(spark, cache).collect()]
    assert len(digests) == len(set(digests))
    before = len(digests)
    count_tokens(documents(spark, [(1, rows[5][1]), (2, "brand new")]), tokenizer(), cache, by_word=True).collect()
    assert read_cache(spark, cache).count() == before + 1
    assert count_tokens(documents(spark, []), tokenizer(), cache).count() == 0


def test_counts_of_a_piece_model(spark):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    cache = tempfile.mkdtemp(prefix="token-counts-") + "/cache"
    got = count_tokens(documents(spark, [(1, "a  b\nc"), (2, "a b c"), (3, None)]), path, cache).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == {1: len(model.encode("a  b\nc")), 2: len(model.encode("a b c")), 3: 0}


def test_files_return_every_document(spark):
    rows = odd_documents(spark)
    folder = tempfile.mkdtemp(prefix="sequences-")
    files = write_sequences(clashing(documents(spark, rows)).repartition(3), folder, tokenizer(), END, length=64, by_word=True)
    want, start = [], 0
    for i, t in sorted(rows, key=lambda r: r[0]):
        ids = [*library_ids(t), END]
        want.append((i, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted(tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r)) for r in read_documents(files).collect()) == want
    stream = b"".join(w[3] for w in want)
    for f in files.orderBy("part").collect():
        sequences = SequenceFile(f["path"])
        ids = np.concatenate([sequences[i][0][sequences[i][1].to_numpy(zero_copy_only=False)] for i in range(len(sequences))])
        assert ids.dtype == np.uint16
        assert all(len(sequences[i][0]) == 64 for i in range(len(sequences)))
        assert ids.astype("<u4").tobytes() == stream[4 * f["start"] : 4 * (f["start"] + f["n_tokens"])]
    none = write_sequences(documents(spark, []), folder, tokenizer(), END, by_word=True)
    assert read_documents(none).count() == 0


def test_repeated_documents_can_stand_apart(spark):
    rows = [(i, f"text number {i} " * 20) for i in range(40) for _ in range(1 + i % 2)]
    pieces = pack(documents(spark, rows).repartition(3), tokenizer(), END, length=64, by_word=True, repeats_apart=True).collect()
    begins = {}
    for p in sorted(pieces, key=lambda p: p["sequence_id"]):
        if p["start"] == 0:
            begins.setdefault(p["doc_id"], []).append(p["sequence_id"])
    assert {i: len(s) for i, s in begins.items()} == {i: 1 + i % 2 for i in range(40)}
    assert all(s[0] != s[1] for s in begins.values() if len(s) == 2)


def test_cuts_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(40):
        total = rng.randrange(1, 60)
        cuts, penalty = np.arange(total + 1), np.array([rng.choice([0, 1, 5]) for _ in range(total + 1)])
        length = rng.randrange(1, 20)
        cost = [0]
        for j in range(1, total + 1):
            cost.append(min(cost[i] + length - (j - i) for i in range(max(0, j - length), j)) + penalty[j])
        path = best_cuts(cuts, penalty, length)
        assert path[0] == 0 and path[-1] == total and max(np.diff(path)) <= length
        assert sum(length - np.diff(path)) + sum(penalty[path[1:]]) == cost[-1]
    assert max(np.diff(possible_cuts(5000, np.array([10]), np.array([], int))[0])) <= 128


@pytest.mark.parametrize("block", [300, 500_000])
def test_pieces_rebuild_every_document(spark, monkeypatch, block):
    monkeypatch.setattr("talentgrid.llm.packing.BLOCK", block)
    rows = odd_documents(spark)
    pieces = pack(clashing(documents(spark, [*rows, (500, "repeated row"), (500, "repeated row")])), tokenizer(), END, length=64, by_word=True).collect()
    for i, t in rows:
        mine = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.array([*library_ids(t), END], "<u4").tobytes()
        assert b"".join(bytes(p["ids"]) for p in mine) == ids and zlib.crc32(ids) is not None
        assert [p["start"] for p in mine] == [sum(q["length"] for q in mine[:k]) for k in range(len(mine))]
        assert all(p["doc_tokens"] * 4 == len(ids) for p in mine)
    assert sum(p["doc_id"] == 500 and p["start"] == 0 for p in pieces) == 2
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= 64
    assert pack(documents(spark, []), tokenizer(), END).count() == 0
