from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundlens.llm.packing import WordEncoder, fullest_mix, pack, plan_sequences


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def reachable(lengths, counts, capacity):
    """Sums that some mix with the longest piece reaches, by plain enumeration."""
    sums = {lengths[-1]}
    for n in lengths:
        for _ in range(counts[n] - (n == lengths[-1])):
            sums |= {s + n for s in sums if s + n <= capacity}
    return sums


def test_mix_leaves_the_least_slack():
    rng = random.Random(1)
    for _ in range(200):
        counts = {rng.randint(1, 60): rng.randint(1, 4) for _ in range(rng.randint(1, 7))}
        lengths, capacity = sorted(counts), rng.randint(60, 100)
        mix = fullest_mix(lengths, counts, capacity)
        assert all(0 < c <= counts[n] for n, c in mix.items()) and lengths[-1] in mix
        assert sum(n * c for n, c in mix.items()) == max(reachable(lengths, counts, capacity))


def test_plan_places_every_piece_once():
    rng = random.Random(2)
    counts = {rng.randint(1, 1500): rng.choice([1, 3, 500]) for _ in range(900)}
    places = plan_sequences(counts, 4096)
    placed, filled = defaultdict(int), defaultdict(int)
    for length, first, copies, repeats, sequence, _ in places:
        assert placed[length] == first
        placed[length] += copies * repeats
        for s in range(sequence, sequence + repeats):
            filled[s] += copies * length
    assert placed == counts
    assert sum(4096 - n for n in filled.values()) <= 2 * 4096


def test_pieces_round_trip(spark, tokenizer):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["Don't", "naïve", "x=1", "the", "ΑΣ", "ét\x1ce"]) for _ in range(n)) for n in (1, 50, 700, 9000, 3)]
    texts += ["", None, " \n\t", "a b c", texts[1], "<|endoftext|> x"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack(docs.repartition(3), tokenizer, capacity=512).collect()
    encode = Tokenizer.from_file(tokenizer).encode
    sequences = defaultdict(list)
    for doc, text in enumerate(texts):
        ids = encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted((r for r in rows if r.doc == doc), key=lambda r: r.start)
        at = 0
        for r in own:
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], dtype="<u4").tobytes())
            sequences[r.sequence_id].append((r.offset, r.length))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512


def test_remembered_words_encode_like_whole_texts(tokenizer):
    rng = random.Random(6)
    signs = ["'", "s", "LL", "*", "—", "é", "e\u0301", "7", "x9", ".", " ", "\n", "\x1c", "\xa0", "ß", "İ", "<|endoftext|>", "<|", "_", "`", "漢"]
    texts = ["".join(rng.choice(signs) for _ in range(40)) for _ in range(400)]
    whole = Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(b, "<u4").tolist() for b in WordEncoder(tokenizer).encode(texts)] == [e.ids for e in whole]


def test_new_words_are_encoded_many_at_a_time_and_once(tokenizer):
    letters = "abcdeéßñü"
    words = [a + b + c + d for a in letters for b in letters for c in letters for d in letters]
    encoder, given = WordEncoder(tokenizer), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    whole, encoder.tokenizer = encoder.tokenizer, Counting()
    for _ in range(2):
        found = list(encoder.encode([" ".join(words)]))
    assert np.frombuffer(found[0], "<u4").tolist() == whole.encode(" ".join(words), add_special_tokens=False).ids
    assert len(given) <= len(words) / 100


def test_forgotten_words_and_words_cut_in_two(tokenizer):
    rng = random.Random(7)
    # U+0958 is a letter that the tokenizer takes for a letter and a mark.
    words = ["the", "été", "\u0958a", "naïve", "İx", "b<|endoftext|>c", "<|ENDOFTEXT|>", "it's", "a=1", "ΑΣ", "漢字"]
    words += [f"w{chr(97 + n)}" for n in range(26)]
    encoder, whole = WordEncoder(tokenizer, parts=20), Tokenizer.from_file(tokenizer)
    for _ in range(30):
        texts = [" ".join(rng.choices(words, k=rng.randint(0, 6))) for _ in range(3)]
        found = [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)]
        assert found == [whole.encode(t, add_special_tokens=False).ids for t in texts]
        assert len(encoder.slots) <= 20 + 18 * 4


def test_no_rows_and_no_ids(spark, tokenizer):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert [r.length for r in pack(docs, tokenizer).collect()] == [3, 3]
    assert pack(docs.limit(0), tokenizer).count() == 0
