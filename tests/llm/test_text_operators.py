"""Text operators against brute force, on small made-up documents with odd rows."""

import os
import random
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from funnelworks.llm import bpe, components, line_rules, near_copies, packing, quality_model, repeats, toxicity
from funnelworks.llm.labelled import held_out

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, kept string, n_words int"


def _texts():
    """Made-up prose with copies, near copies, shared passages, nulls, blanks, ties and a very long text."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = prose(60), prose(200)
    texts = [None, "", " \n\t ", "one", "One", "two words", "a " * 300, prose(30_000)]
    texts += [base, base, base.upper(), *(" ".join([*base.split()[:i], "changed", *base.split()[i + 1 :]]) for i in (3, 90, 199))]
    texts += [f"{prose(rng.randrange(0, 80))}\n{passage} {prose(rng.randrange(0, 80))}" for _ in range(12)]
    return texts + [prose(rng.randrange(1, 120)) for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", -1) for i, t in enumerate(_texts())], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_are_those_of_brute_force(docs, empty):
    seen, expected = set(), {}
    for i, text in enumerate(_texts()):
        words, gone = WORD.findall(text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone.update(range(at, at + 20) if window in seen else ())
            seen.add(window)
        expected[i] = (len(words), len(gone), [w for j, w in enumerate(words) if j not in gone])
    found = {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.kept_text)) for r in repeats.remove_repeats(docs).collect()}
    assert found == expected
    assert sum(n for _, n, _ in expected.values()) > 500
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_copies_are_those_of_brute_force(docs, empty, size, percent):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in _texts():
        words = WORD.findall((text or "").translate(low))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
        if all(least[x] == x for x in least):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, words=size, threshold=percent / 100).collect()}
    assert found == {i: (len(s), least[i]) for i, s in enumerate(sets)}
    assert near_copies.near_copies(empty, words=size).count() == 0


def test_split_groups_give_the_same_components(docs, monkeypatch):
    whole = {tuple(r) for r in near_copies.near_copies(docs).collect()}
    monkeypatch.setattr(near_copies, "CELL_SHINGLES", 300)
    assert {tuple(r) for r in near_copies.near_copies(docs).collect()} == whole


def test_components_hold_when_edges_are_chosen_anew(spark):
    """Each time the edges are worked out, they lead to another node of the same component."""

    def star(batches):
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            yield pa.record_batch({"a": nodes, "b": np.full(len(nodes), np.random.default_rng().choice(nodes))})

    found = components.connected_components(spark.range(0, 500, 1, 1).mapInArrow(star, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(i, 0) for i in range(500)]


def test_line_rules_count_as_stated(docs, empty):
    junk = ["menu | home | news | shop | help | more", "BUY!! NOW!! ALL!! OF!! IT!! FAST!!"]
    spark = docs.sparkSession
    text = "The first line holds nine words and a stop.\n" + "\n".join(junk) + "\nThe first line holds nine words and a stop.\n"
    rows = spark.createDataFrame([(1, text), (2, "\n".join(junk * 2)), (3, "x $ é"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in line_rules.clean_lines(rows).collect()}
    assert found[1].clean_text == "The first line holds nine words and a stop.\n"
    assert (found[1].n_words, found[1].n_dup_lines, found[1].n_repeat_words) == (35, 1, 18)
    assert not found[2].kept and found[2].n_dup_lines == 2
    assert (found[3].word_chars, found[3].n_symbols, found[3].base_failed) == (3, 1, True)
    assert (found[4].n_words, found[4].clean_text, found[4].kept) == (0, None, False)
    assert line_rules.clean_lines(docs).count() == docs.count()
    assert line_rules.clean_lines(empty).count() == 0


def test_a_phrase_fails_only_lines_that_it_makes_up(spark):
    """The article is made up for the test."""
    article = "The council published its new privacy policy on Monday, and residents may read all nine pages of it in the town library."
    found = line_rules.clean_lines(spark.createDataFrame([(article + "\nSee our privacy policy here\n",)], "text string")).first()
    assert (found.clean_text, found.n_lost_words, found.kept) == (article + "\n", 5, True)


def test_a_text_is_judged_alike_whatever_lies_next_to_it(spark):
    """Made-up texts whose ends and beginnings would form boilerplate phrases together, dealt in several ways."""
    line = "The council met on Monday to talk about roads.\n"
    texts = [line + "read about our privacy", " policy and more\n" + line, line + "click", " here to\n" + line, "terms of", " use\n" + line] * 2 + _texts()[:12]
    rows = list(enumerate(texts))
    judged = []
    for seed in range(4):
        random.Random(seed).shuffle(rows)
        docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1 + 2 * seed)
        judged.append(sorted(map(tuple, line_rules.clean_lines(docs).drop("text").collect())))
    alone = [tuple(line_rules.clean_lines(spark.createDataFrame([row], "doc_id long, text string")).drop("text").first()) for row in rows[:6]]
    assert judged[0] == judged[1] == judged[2] == judged[3]
    assert set(alone) <= set(judged[0])
    assert {row[8] for row in judged[0] if row[0] == 0} == {True}


def test_encoding_equals_the_library_and_decodes_to_the_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec, library, rng = bpe.Codec(bpe.read_vocabulary(path)), Tokenizer.from_file(path), random.Random(3)
    texts = [t or "" for t in _texts()] + ["a" * 2000, "<|endoftext|>x<|endoftext|>", "don't we'LL  \n\n x", "東京 🎉\x1c\x85\xa0 ½²"]
    texts += ["".join(chr(rng.choice([rng.randrange(9, 127), rng.randrange(160, 0x600), rng.randrange(0x2000, 0x2100)])) for _ in range(40)) for _ in range(500)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_packed_pieces_fill_sequences_without_gaps(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    held = bpe.read_vocabulary(path)
    rows = packing.pack_documents(docs, held).collect()
    library = Tokenizer.from_file(path)
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(_texts())}
    places, covered = {}, {i: 0 for i in ids}
    for r in rows:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert len(part) == r.length <= 1024
        assert r.ids == part
        assert r.ids_crc32 == crc32(b"".join(x.to_bytes(4, "little") for x in part))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        covered[r.doc_id] += r.length
    assert covered == {i: len(x) for i, x in ids.items()}
    for place in places.values():
        ends = [0]
        for offset, length in sorted(place):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024
    assert len(places) <= sum(map(len, ids.values())) // 1024 + 2
    assert packing.pack_documents(empty, held).count() == 0
    layout = packing.pack_documents(docs, held, with_ids=False)
    assert sorted(layout.collect()) == sorted(packing.pack_documents(docs, held).drop("ids").collect())


def test_pieces_of_one_long_document_are_packed_in_several_cells(docs):
    held = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs.where("doc_id = 7"), held, cell_rows=20).collect()
    cells = [r.sequence_id >> 40 for r in rows]
    assert len(rows) > 60 and max(map(cells.count, cells)) <= 40


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_models_judge_held_out_texts(spark, docs, empty, kind):
    """Invented insults mark the toxic texts, and strings of marks the poor ones."""
    rng, rows, labels = random.Random(9), [], []
    for i in range(900):
        words = [rng.choice("rain sun tree road book lamp door salt".split()) for _ in range(rng.randrange(8, 60))]
        bad = rng.random() < 0.3
        if bad and kind == "toxic":
            words.insert(rng.randrange(len(words)), rng.choice(["blorkhead", "snivelwort"]))
        elif bad:
            words = [w + rng.choice(["###", "$$$"]) for w in words]
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad if kind == "toxic" else not bad)))
    texts, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, f"doc_id long, {kind} int")
    fit, score = (toxicity.fit_toxicity, toxicity.score_toxicity) if kind == "toxic" else (quality_model.fit_quality, quality_model.score_quality)
    model = fit(texts, marks)
    judged = score(texts, model).where(held_out("doc_id")).join(marks, "doc_id").collect()
    assert sum(r.predicted == r[kind] for r in judged) >= 0.97 * len(judged) > 100
    assert score(docs, model).where("score between 0 and 1").count() == docs.count()
    assert {r.score for r in score(docs, fit(empty, marks)).collect()} == {0.5}
