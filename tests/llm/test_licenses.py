"""Licence phrases against a plain search, and licence notices with changed words and decorations."""

from __future__ import annotations

import random

from sensorfuse.llm import licenses, words
from sensorfuse.llm.license_notices import NOTICES
from tests.llm import expected

MIT = next(text for label, text in NOTICES if label == "mit")


def scanned(spark, texts):
    docs = spark.createDataFrame([(i, t, "p", 3) for i, t in enumerate(texts)], "doc_id long, text string, phrases string, n_words int")
    return {r.doc_id: r for r in licenses.scan_licenses(docs.repartition(3)).collect()}


def test_phrases_and_notices(spark):
    decorated = "Ü 漢 header\n" + MIT.replace("\n", "\n// * ").replace("Software", "Program", 3)
    texts = [None, "", " . ", "x" * 100_000, "MIT License", "the MIT\n-license; mit mit license general public general public license", decorated,
             decorated + " some own words " + MIT, MIT[: len(MIT) // 3], "Licensed under CC BY-NC 4.0.", "word " * 300_000 + "Apache License", "mit license " * 5000]
    got = scanned(spark, texts)
    for i, text in enumerate(texts):
        n, places = expected.license_phrases(text)
        assert got[i].n_words == n and sorted((p.word, p.label) for p in got[i].phrases) == places
        assert all(expected.normal_words(text[p.start : p.end]) in [x.split() for x in expected.PHRASES] for p in got[i].phrases)
    assert [p.label for p in got[7].passages] == ["mit", "mit"] and got[7].passages[1].share == 1
    (passage,) = got[6].passages
    assert passage.share > 0.9 and texts[6][passage.start : passage.end].split()[0] == "Permission"
    assert not got[8].passages and [p.label for p in got[9].passages] == ["cc-by-nc"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.scan_licenses(docs).columns == ["doc_id", "n_words", "phrases", "passages"] and licenses.scan_licenses(docs).count() == 0


def test_automaton_knows_all_places():
    draw = random.Random(1)
    for _ in range(200):
        sequence = [draw.choice("abc") for _ in range(draw.randrange(14))]
        automaton = licenses.SuffixAutomaton(sequence)
        run = [draw.choice("abc") for _ in range(draw.randrange(1, 5))]
        state = 0
        for item in run:
            state = automaton.steps[state].get(item) if state is not None else None
        want = [end for end in range(len(run), len(sequence) + 1) if sequence[end - len(run) : end] == run]
        assert sorted(automaton.ends(state) if state is not None else []) == want


def test_words_in_blocks(monkeypatch):
    text = "Über the HILL, 漢字-x 12\tend".encode()
    monkeypatch.setattr(words, "BLOCK", 3)
    assert [w.decode() for block in words.word_blocks(text) for w in block] == expected.normal_words(text.decode())
    assert [text.decode()[a:b] for a, b in words.original_spans(text, [(3, 5), (0, 1), (4, 6)])] == ["漢字-x", "Über", "x 12"]
