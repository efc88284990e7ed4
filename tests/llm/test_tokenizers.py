import hashlib
import random
import sys

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from tests.conftest import source

from codecensus.llm import jobs
from codecensus.llm.byte_bpe import ByteBpe, MergeTable, bpe_encoded, bpe_text, read_ranks
from codecensus.llm.token_counts import PieceCounter, in_parts, token_count

RANKS = jobs.tokenizer_file(jobs.BPE_RANKS, None)
MODEL = jobs.tokenizer_file(jobs.PIECE_MODEL, None)


def odd_texts():
    """Made-up strings of letters, marks, white space and special strings from many scripts."""
    rng = random.Random(11)
    parts = ["<s>", "</s>", "<unk>", "<0x0A>", "<|endoftext|>", "▁", " ", "  ", "\n", "\r", "\t", " ", "　", "é", "é",
             "ß", "漢", "🙂", "‍", "a", "the", "The", "'s", "'LL", "12", "٣", "½", "_", "--", "\x00", "\x1c", "\u0085", "ﬁ", "İ"]
    chars = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    yield from ("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000))
    yield from ("".join(rng.choices(chars, k=rng.randint(1, 12))) for _ in range(3000))


def python_calls(work):
    """How many functions are called from Python during `work()`."""
    calls = 0

    def count(frame, event, argument):
        nonlocal calls
        calls += event in ("call", "c_call")

    sys.setprofile(count)
    try:
        work()
    finally:
        sys.setprofile(None)
    return calls


def test_pieces_like_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    counter = PieceCounter(MODEL)
    assert [t for t in odd_texts() if counter.count(t) != len(library.encode(t))] == []
    texts = {r["doc_id"]: r["text"] for r in jobs.table(spark, source("sf0.01"), "documents").collect()}
    for r in jobs.count_pieces(spark, source("sf0.01")).collect():
        n = len(library.encode(texts[r["doc_id"]]))
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(texts[r["doc_id"]].encode()), n, n > 4096)


def test_pieces_of_texts_in_parts():
    """Null, empty and long texts keep their own counts wherever a part ends."""
    library = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    texts = [None, "", *odd_texts(), "", None, "long text " * 500, None, "", "the end"]
    counter = PieceCounter(MODEL)
    for size in (1, 100, 10_000_000):
        parts = in_parts(pa.array(texts), size)
        assert [t for part in parts for t in part.to_pylist()] == texts
        assert [n for part in parts for n in counter.count_each(part)] == [len(library.encode(t or "")) for t in texts]
    assert [len(part) for part in in_parts(pa.array([], pa.string()))] == [0]


def test_repeated_words_take_no_python_calls():
    """The Python calls grow with the distinct words, not with the texts that hold them."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(500)]
    texts = pa.array([" ".join(rng.sample(words, k=len(words))) for _ in range(200)])
    assert python_calls(lambda: PieceCounter(MODEL).count_each(texts)) - python_calls(lambda: PieceCounter(MODEL)) < 20 * 500


def test_byte_tokens_like_the_library(spark):
    library = tiktoken.Encoding("test", pat_str=jobs.BPE_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    bpe = ByteBpe(RANKS, jobs.BPE_PATTERN)
    texts = list(odd_texts())
    packed = bpe.encode(texts)
    assert [t for t, ids in zip(texts, packed) if np.frombuffer(ids, "<u4").tolist() != library.encode_ordinary(t)] == []
    assert [bpe.decode(ids).decode() for ids in packed] == texts
    texts = {r["doc_id"]: r["text"] for r in jobs.table(spark, source("sf0.01"), "documents").collect()}
    for r in jobs.encode_and_decode(spark, source("sf0.01")).collect():
        ids = np.array(library.encode_ordinary(texts[r["doc_id"]]), "<u4")
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_merges_of_small_vocabularies_like_the_library():
    """Made-up tokens in random order, so that merges often form pairs that come before them."""
    rng = random.Random(5)
    for letters in ("a", "ab", "abc") * 40:
        tokens = set()
        for _ in range(12):
            tokens.add("".join(rng.choices([*letters, *sorted(tokens)], k=2))[:12])
        tokens = rng.sample(sorted(tokens), k=len(tokens))
        ranks = {token: rank for rank, token in enumerate([*(bytes([b]) for b in range(256)), *map(str.encode, tokens)])}
        library = tiktoken.Encoding("test", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
        words = ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(100)]
        words = [word for word in words if word not in tokens]  # the library doesn't merge these
        found = MergeTable(ranks).replay([word.encode() for word in words])
        ids = [part.tolist() for part in np.split(found.values, found.starts[1:])]
        assert ids == [library.encode_ordinary(word) for word in words]


def test_new_words_are_merged_together():
    """The Python calls for each new word don't grow with its length or merges."""
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(20_000))
    bpe = ByteBpe(RANKS, jobs.BPE_PATTERN)
    assert python_calls(lambda: bpe.encode([text])) < 20 * 20_000


def test_odd_rows(odd_documents, no_documents):
    library = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    encoded = odd_documents.select("text", token_count(MODEL)("text").alias("n"),
                                   bpe_encoded(RANKS, jobs.BPE_PATTERN)("text").alias("found"))
    for r in encoded.select("text", "n", bpe_text(RANKS)("found.ids").alias("decoded")).collect():
        assert r["n"] == len(library.encode(r["text"] or ""))
        assert bytes(r["decoded"]) == (r["text"] or "").encode()
    assert no_documents.select(token_count(MODEL)("text"), bpe_encoded(RANKS, jobs.BPE_PATTERN)("text")).count() == 0
