"""Rank encoding, token alignment and periodic runs against libraries and brute force, on made-up texts."""

import os
import random
import subprocess
import sys
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from funnelworks.llm import rank_encoding, token_alignment, word_runs
from funnelworks.llm.bpe import SPLIT, read_vocabulary

SCHEMA = "doc_id long, text string, ids string, runs int, n_best int"


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts():
    """Nulls, blanks, repeats, special tokens, characters of many bytes, literal word marks and very long words."""
    rng = random.Random(7)
    texts = [None, "", " ", "   ", "a", "a", " lead", "trail ", "hello  wörld\n x\n  y \n\n z ", "don't we'LL  \n\n x", "\t tab\t  t"]
    texts += ["東京🎉𝔘 a▁b", "x▁ y", "<|endoftext|> <s> </s>x", "é\x00b\x1c z\x85 q", "　x\xa0y ﬁ Ⅷ", "a" * 5000, " " * 3000, "rain tree " * 3000]
    texts.append("".join(rng.choice("abcdeth") for _ in range(4000)))
    kinds = [(9, 127), (160, 0x600), (0x2000, 0x2100), (0x1F300, 0x1F600)]
    return texts + ["".join(rng.choice([" ", "\n", chr(rng.randrange(*rng.choice(kinds)))]) for _ in range(40)) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", -1, -1) for i, t in enumerate(_texts())], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_rank_encoding_equals_the_library_and_decodes_to_the_text(docs, empty):
    ranks = rank_encoding.read_ranks(_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = rank_encoding.encode_ranked(docs, ranks)
    found = {r.doc_id: r for r in rank_encoding.decode_ranked(encoded, ranks).collect()}
    for i, text in enumerate(_texts()):
        assert found[i].ids == library.encode_ordinary(text or "")
        assert found[i].decoded == (text or "").encode()
    assert rank_encoding.decode_ranked(rank_encoding.encode_ranked(empty, ranks), ranks).count() == 0


def test_rank_encoding_merges_in_small_matrices_and_keeps_whole_tokens(monkeypatch):
    """In this made-up vocabulary no merges lead to ``abcd``, but as a whole word it is that token."""
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"abcd": 258, b"aa": 259, b"aaaa": 260}
    library = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    monkeypatch.setattr(rank_encoding, "CELLS", 16)
    monkeypatch.setattr(rank_encoding, "LONGEST", 8)
    rng = random.Random(2)
    words = ["abcd", "abcda"] + ["".join(rng.choice("abcd") for _ in range(rng.randrange(1, 20))) for _ in range(300)]
    found = rank_encoding.RankVocabulary.of(ranks).encode_words([w.encode() for w in words])
    assert [x.tolist() for x in found] == [library.encode_ordinary(w) for w in words]


def _groups(text, a, a_bytes, b, b_bytes):
    """The groups of both sides' ids, from the bytes of each token."""
    if not text:
        return []
    ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    spelt = [[labels[i] for i in x] for labels, x in zip((a_bytes, b_bytes), ids, strict=True)]
    if {b"".join(x) for x in spelt} != {f" {text}".encode()}:
        return []
    ends = [list(accumulate(map(len, x))) for x in spelt]
    out, at = [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        to = ends[0].index(end) + 1, ends[1].index(end) + 1
        out.append((ids[0][at[0] : to[0]], ids[1][at[1] : to[1]]))
        at = to
    return out


def test_alignment_and_link_scores_are_those_of_brute_force(docs, empty):
    paths = _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    names = map(b.id_to_piece, range(b.vocab_size()))
    b_bytes = [bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    a_bytes = read_vocabulary(paths[0]).labels
    groups = [_groups(t, a, a_bytes, b, b_bytes) for t in _texts()]
    counts = Counter((x[-1], y[-1]) for g in groups for x, y in g)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))

    aligned = token_alignment.align_tokens(docs, *paths)
    links = token_alignment.count_links(aligned)
    assert {(r.a, r.b): r.links for r in links.collect()} == counts
    found = {r.doc_id: r for r in token_alignment.score_links(aligned, links).collect()}
    for i, g in enumerate(groups):
        linked = [(x[-1], y[-1]) for x, y in g]
        assert found[i].groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        assert (found[i].n_a, found[i].n_b, found[i].n_groups) == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g))
        assert (found[i].n_best, found[i].count_sum) == (sum(counts[p] == best[p[1]] for p in linked), sum(counts[p] for p in linked))
    none = token_alignment.align_tokens(empty, *paths)
    assert token_alignment.score_links(none, token_alignment.count_links(none)).count() == 0


def test_alignment_starts_no_threads_that_stay():
    """In a process of its own, as other tests may have started some."""
    code = """
import os, sys
from funnelworks.llm import token_alignment
from funnelworks.llm.bpe import read_vocabulary
paths = sys.argv[1:]
with open(paths[0], encoding="utf-8") as a, open(paths[1], "rb") as b:
    aligner = token_alignment.Aligner(a.read(), read_vocabulary(paths[0]).labels, b.read())
before = len(os.listdir("/proc/self/task"))
aligner.align([f" word{i}" for i in range(2000)], 100)
print(len(os.listdir("/proc/self/task")) - before)
"""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    ran = subprocess.run([sys.executable, "-c", code, _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model")], cwd=root, capture_output=True, text=True, check=True)
    assert ran.stdout.strip() == "0"


def _runs(words, least, repeats):
    """Every maximal stretch in which words a period apart are equal, unless a smaller period does."""
    out = []
    for period in range(1, len(words) // repeats + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                end = i + period
                smaller = any(all(words[k] == words[k + p] for k in range(start, end - p)) for p in range(1, period))
                if end - start >= max(least, repeats * period) and not smaller:
                    out.append((start, end - start, period))
                start = None
    return sorted(out, key=lambda r: (r[0], r[2]))


def _periodic_texts():
    """Made-up words in which short pieces repeat, whole or cut off, next to and over each other."""
    rng, texts = random.Random(1), [None, "", "a", "a a a a a", " a a\na a a  a ", "a " * 400]
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(6)):
            words += [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randrange(9))]
            piece = [rng.choice("abc") for _ in range(rng.randrange(1, 14))]
            words += (piece * 9)[: rng.randrange(len(piece) * 9)]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("least", "repeats"), [(6, 4), (12, 5)])
def test_runs_are_those_of_brute_force(spark, empty, least, repeats):
    texts = _periodic_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in word_runs.collapse_runs(docs, least_words=least, repeats=repeats).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = _runs(words, least, repeats)
        gone = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == expected
        assert found[i].collapsed_text.split() == [w for k, w in enumerate(words) if k not in gone]
    assert word_runs.collapse_runs(empty).count() == 0


def test_runs_of_long_periods_are_caught_and_a_prefix_has_no_later_ones():
    rng = np.random.default_rng(3)
    words = np.concatenate([rng.integers(1, 2**60, 500), np.tile(rng.integers(1, 2**60, 3000), 5)]).astype(np.uint64)
    assert [x.tolist() for x in word_runs.catch_runs(words, len(words))] == [[500], [15000], [3000]]
    assert [x.tolist() for x in word_runs.catch_runs(words[:12499], 12499)] == [[], [], []]
    assert [x.tolist() for x in word_runs.catch_runs(words[:12500], 12500)] == [[500], [12000], [3000]]
