import numpy as np
import pyarrow as pa

from funnelworks.llm import bpe, token_alignment


def test_frequent_words_stay_remembered_among_many_new_ones(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 8)
    codec = bpe.Codec(bpe.Vocabulary({b: bytes([b]) for b in range(256)} | {256: b"<end>"}, [], {"<end>": 256}))
    encode, met = codec._automaton.encode, []
    monkeypatch.setattr(codec._automaton, "encode", lambda word: met.append(word) or encode(word))
    for i in range(50):
        assert codec.encode("the") == list(b"the")
        codec.encode(f"{i}")
    assert met.count(b"the") == 1 and len(codec) + len(codec._before) <= 8


def test_frequent_segments_are_aligned_once_among_many_new_ones(monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 8)
    met = []

    class OneToken:
        def align(self, segments, together):
            met.extend(segments)
            n = len(segments)
            one, links = np.ones(n, np.int64), pa.ListArray.from_arrays(pa.array(range(n + 1), pa.int32()), pa.array([1] * n, pa.int32()))
            return {"n_a": one, "n_b": one, "n_groups": one, "groups": pa.array(["1|1"] * n), "a_links": links, "b_links": links}

    held = token_alignment.AlignedTexts(OneToken())
    for i in range(50):
        assert held.align([f"the {i}"])["groups"] == ["1|1;1|1"]
    assert met.count(" the") == 1 and len(held) <= 8


def test_a_workers_next_task_knows_the_segments_of_the_last(monkeypatch):
    met = []

    class OneToken:
        def __init__(self, *_files):
            pass

        def align(self, segments, together):
            met.extend(segments)
            return {"groups": pa.array(["1,2|3"] * len(segments))}

    monkeypatch.setattr(token_alignment, "Aligner", OneToken)
    token_alignment._aligned_texts.cache_clear()
    long = "x" * 1000
    for _ in range(2):
        # Each task gets its own copies of the files' contents.
        held = token_alignment._aligned_texts("".join(["made ", "up"]), tuple([(1, b"a")]), bytes([1, 2]))
        made = held.align([f"the {long}", None, "the"])
        assert [list(made[c]) for c in ("n_a", "n_b", "n_groups")] == [[4, 0, 2], [2, 0, 1], [2, 0, 1]]
        assert [made[c].to_pylist() for c in ("a_links", "b_links")] == [[[2, 2], [], [2]], [[3, 3], [], [3]]]
    token_alignment._aligned_texts.cache_clear()
    assert met.count(" the") == 1 and f" {long}" not in held
