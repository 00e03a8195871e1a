"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.llm import byte_pairs, chat, decision_list, license_scan, personal_data, rule_ensemble, toxicity, wordblocks

# Made-up texts: empty, odd characters, repeats, one very long word and one very long text.
ODD_TEXTS = [None, "", " \t\n", "a", "one two", "Ünïcode ВЕРХ 漢字 \U0001F600 end", "x" * 50_000,
             "the cat sat on the mat " * 400, "a\x0bb\x0cc\x00d", "same line\nsame line\n\nother", "'s 12 34,5  \n\n  !?"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "clash", 1.5) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None, None), (3, "a", "clash", 1.5)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, statistics string, toxicity double")


def test_words_match_a_regular_expression():
    texts = [t or "" for t in ODD_TEXTS]
    b = wordblocks.text_bytes(pa.array(texts))
    for alphabet, pattern in ((wordblocks.NOT_SPACE, r"[^\x20\x09-\x0D]+"),
                              (wordblocks.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")):
        w = wordblocks.words_of(b, alphabet)
        got = [[bytes(b.raw[s:e]).decode() for s, e in zip(w.start[i:j], w.end[i:j])] for i, j in zip(w.bounds, w.bounds[1:])]
        assert got == [re.findall(pattern, t) for t in texts]


def test_byte_pairs_match_the_reference_encoder_and_decode(spark, odd):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks_path())
    reference = tiktoken.Encoding("t", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.parse_ranks(ranks), special_tokens={})
    done = byte_pairs.decode_ids(byte_pairs.encode_texts(odd, ranks), ranks)
    for r in done.collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == reference.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")


def test_backtracking_matches_merging():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258, b"cd": 259, b"bcd": 260, b"aab": 261}
    encoder = byte_pairs.BytePairEncoder(ranks)
    rng = np.random.default_rng(1)
    for _ in range(3000):
        piece = bytes(rng.choice(list(b"abcd"), rng.integers(1, 12)).tolist())
        if piece not in ranks:
            assert encoder.encode_piece(piece) == encoder.merge(piece), piece


def test_frequent_pieces_stay_known_while_rare_ones_go(monkeypatch):
    monkeypatch.setattr(byte_pairs, "MEMO_ENTRIES", 10)
    encoder = byte_pairs.BytePairEncoder({bytes([b]): b for b in range(256)})
    asked = []
    merge_piece = encoder.encode_piece
    monkeypatch.setattr(encoder, "encode_piece", lambda piece: asked.append(piece) or merge_piece(piece))
    for i in range(100):
        assert np.frombuffer(encoder.encode(f"the {i}"), "<u4").tolist() == list(f"the {i}".encode())
    assert asked.count(b"the") == 1 and len(asked) == 101


def test_ids_without_a_token_are_an_error():
    tokens = pa.array([b"a", None, b"bc"], pa.binary())
    decode = lambda *rows: byte_pairs._decoded(pa.array([r if r is None else np.array(r, "<u4").tobytes() for r in rows], pa.binary()), tokens)
    assert decode([2, 0], None, [], [0]).to_pylist() == [b"bca", b"", b"", b"a"]
    with pytest.raises(KeyError):
        decode([0], [1])


def test_counts_match_brute_force(odd):
    for r in decision_list.add_counts(odd.withColumn("copy", F.col("text"))).collect():
        text = r["copy"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 3000 else set(windows)
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_decision_list_learns_a_conjunction():
    rng = np.random.default_rng(2)
    rows = [{name: float(v) for name, v in zip(decision_list.STATISTICS, rng.random(6))} for _ in range(3000)]
    for r in rows:
        r["rejected"] = int(r["word_length"] > 0.6 and r["distinct_share"] <= 0.5)
    rules = decision_list.learn(rows)
    caught = [any(decision_list._covers(rule, r) for rule in rules) for r in rows]
    assert np.mean([c == bool(r["rejected"]) for c, r in zip(caught, rows)]) > 0.97
    assert decision_list.learn([]) == []


def test_rule_ensemble_on_held_out_rows_and_odd_texts(spark, odd):
    rng = np.random.default_rng(3)
    values = rng.random((4000, len(rule_ensemble.STATISTICS)))
    y = ((values[:, 3] < 0.3) | ((values[:, 0] > 0.5) & (values[:, 9] < 0.6))).astype(float)
    model = rule_ensemble.fit(values[:3000], y[:3000], list(rule_ensemble.STATISTICS))
    test = spark.createDataFrame([(*map(float, v), float(t)) for v, t in zip(values[3000:], y[3000:])],
                                 [*rule_ensemble.STATISTICS, "y"]).withColumn("statistics", F.struct(*rule_ensemble.STATISTICS))
    right = test.where((model.score() >= 0.5) == (F.col("y") == 1)).count()
    assert right > 960
    scored = rule_ensemble.add_statistics(odd).select("doc_id", model.score().alias("s")).collect()
    assert len(scored) == len(ODD_TEXTS) + 2 and all(0 <= r.s <= 1 for r in scored)
    assert rule_ensemble.fit(values[:0], y[:0], list(rule_ensemble.STATISTICS)).rules == ()


def test_toxic_sentences_are_found_from_document_labels(spark, odd):
    rng = np.random.default_rng(4)
    neutral = [f"word{i}" for i in range(200)]

    def document(toxic):  # "grumbul" stands for an insult; it is a made-up word
        sentences = [" ".join(rng.choice(neutral, 8)) for _ in range(6)]
        if toxic:
            sentences[rng.integers(6)] += " Grumbul!"
        return ". ".join(sentences)

    rows = [(i, document(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs.where("doc_id < 600"))
    for r in toxicity.score_texts(docs.where("doc_id >= 600"), model).collect():
        assert (r.toxicity >= 0.5) == bool(r.toxic)
        places = [r.text[s.start:s.end] for s in r.toxic_sentences]
        assert len(places) == r.toxic and all("Grumbul" in p and "." not in p for p in places)
    assert all(r.toxicity < 0.5 for r in toxicity.score_texts(odd, model).collect())
    assert toxicity.train(docs.limit(0)).bias == 0


def test_long_clean_texts_are_not_toxic():
    # "grumbul" stands for an insult; it is a made-up word. Some toxic texts have none.
    texts = ["one two. three four. " + ("grumbul five." if i % 10 == 0 else "six.") for i in range(600)]
    toxic = np.array([i % 10 == 0 or i % 50 == 1 for i in range(600)])
    words, sentences = toxicity._packed_words(pa.array(texts))
    model = toxicity.fit([np.frombuffer(x, np.uint64) for x in words.to_pylist()],
                         [np.frombuffer(x, "<i4") for x in sentences.to_pylist()], toxic)
    likely = np.ones(1 << 16, bool)
    long, short, bad = toxicity._scores(pa.array(["one two. " * 20_000, "one two.", "one. grumbul."]), model, likely, 0.5)[0].to_pylist()
    assert long == pytest.approx(short) and long < 0.5 < bad


def test_layouts_give_the_same_turns_and_text_survives(spark):
    # Made-up chat records; one text is full of control strings.
    tricky = r"\### Assistant: </turn> ok <|end|> <|user|> |> \\ <||>"
    records = ['{"messages": [{"role": "user", "content": "%s"}, {"role": "assistant", "content": "b"}]}',
               '{"conversations": [{"from": "human", "value": "%s"}, {"from": "gpt", "value": "b"}]}',
               '{"prompt": "%s", "response": "b"}', '{"instruction": "%s", "output": "b"}']
    rows = [(i, r % tricky.replace("\\", "\\\\")) for i, r in enumerate(records)] + [(8, '{"other": 1}'), (9, None)]
    df = spark.createDataFrame(rows, "conv_id bigint, json string")
    turns = chat.canonical_turns(df.select("conv_id", F.parse_json("json").alias("record")))
    done = chat.format_conversations(turns).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in done.collect()}
    expected = ([("user", tricky), ("assistant", "b")], "b")
    assert got == {0: expected, 1: expected, 2: expected, 3: expected, 8: ([], ""), 9: ([], "")}


def test_turns_without_a_number_follow_the_numbered_ones(spark):
    # Made-up chat turns.
    rows = [(1, None, "user", "late"), (1, 1, "assistant", "b"), (1, None, "assistant", "c"), (1, 0, "user", "a"),
            (1, None, None, "no role"), (1, None, None, None), (2, None, "assistant", "alone")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    record = F.to_variant_object(F.struct("turn", "role", "text")).alias("record")
    turns = chat.canonical_turns(df.select("conv_id", record))
    assert turns.where("known_layout").count() == len(rows)
    done = chat.format_conversations(turns).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    assert {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in done.collect()} == {
        1: ([("user", "a"), ("assistant", "b"), ("assistant", "c"), ("user", "late"), ("", "no role")], "bc"),
        2: ([("assistant", "alone")], "alone")}
    unknown = spark.createDataFrame([(1, '{"other": 1}'), (2, None)], "conv_id bigint, json string")
    assert chat.canonical_turns(unknown.select("conv_id", F.parse_json("json").alias("record"))).where("NOT known_layout").count() == 2


def test_personal_data_spans_and_redaction(spark):
    # Made-up personal data.
    text = "Mail a.b@example.com or call +1 (212) 555-0100, card 4111 1111 1111 1111, host 10.0.0.256 and 10.0.0.25."
    df = spark.createDataFrame([(1, text), (2, None), (3, "@@ a@b 1.2.3 ++")], "doc_id bigint, text string")
    found = personal_data.find_personal_data(df)
    rows = {r.doc_id: r for r in found.withColumn("safe", personal_data.redact(F.col("text"), F.col("spans"))).collect()}
    assert [text[s.start:s.end] for s in rows[1].spans if s.base] == [
        "a.b@example.com", "10.0.0.25", "4111 1111 1111 1111", "+1 (212) 555-0100"]
    assert rows[1].safe == "Mail [EMAIL] or call [PHONE], card [CARD], host 10.0.0.256 and [IP]."
    assert rows[2].spans == [] and rows[3].spans == []


def test_cards_next_to_other_digits_are_found(spark):
    # Made-up card numbers, dates and codes.
    card, other = "4111 1111 1111 1111", "5500005555555559"
    texts = [f"paid by {card}", f"two: {other} {other}.", f"Visa {card} 12 27 123", f"call 212-555-0100 {other} now"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = personal_data.find_personal_data(df).withColumn("safe", personal_data.redact(F.col("text"), F.col("spans")))
    rows = [r for r in found.orderBy("doc_id").collect()]
    cards = [[r.text[s.start:s.end] for s in r.spans if s.kind == "card"] for r in rows]
    assert cards[0] == [card] and cards[1] == [other, other] and card in cards[2] and other in cards[3]
    assert [s.base for r in rows for s in r.spans if s.kind == "card"][:3] == [True, False, False]
    assert rows[1].safe == "two: [CARD] [CARD]." and not any("1111" in r.safe or "5555" in r.safe for r in rows)


def test_redaction_covers_overlapping_spans_whole(spark):
    spans = "array(named_struct('kind', 'card', 'start', 2L, 'end', 6L), named_struct('kind', 'phone', 'start', 4L, 'end', 8L))"
    assert spark.range(1).select(personal_data.redact(F.lit("a 123456 b"), F.expr(spans))).first()[0] == "a [CARD] b"


def test_every_block_with_enough_template_words_is_found(spark, odd):
    rng = np.random.default_rng(5)
    templates = {"alpha beta gamma delta epsilon zeta eta theta iota kappa": "greek", "red green blue": "colour"}
    pool = " ".join(templates).split()
    texts = ["\n".join(" ".join(rng.choice(pool, rng.integers(1, 25))) for _ in range(4)) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    for r in license_scan.scan_licenses(df, templates=templates, phrases={"red green": "c"}, containment=0.7).collect():
        best = {}
        words = r.text.split()
        for t, label in templates.items():
            size = license_scan.block_words(t)
            runs = [words[i:i + size] for i in range(len(words))]
            for block in [*map(str.split, r.text.split("\n")), *runs]:
                share = len(set(t.split()) & set(block)) / len(t.split())
                if share >= 0.7 - 1e-9:
                    best[label] = max(best.get(label, 0), share)
        assert {n.label: n.containment for n in r.notices} == pytest.approx(best)
        assert [p.word for p in r.phrase_places] == [i for i in range(len(words)) if words[i:i + 2] == ["red", "green"]]
    assert license_scan.scan_licenses(odd).count() == len(ODD_TEXTS) + 2


def test_wrapped_notices_are_found(spark):
    texts = ["# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General\n"
             "# Public License as published by the Free Software Foundation.",
             "Some words before. Permission is hereby granted, free of charge,\nto any person obtaining a copy of this software\n"
             "and associated documentation files (the \"Software\"), to deal",
             "This program is free software.\n" + "Some other words stand here. " * 9 + "\nYou can redistribute it and/or modify it"
             "\nunder the terms of the GNU General Public License"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [n.label for n in r.notices] for r in license_scan.scan_licenses(df).collect()}
    assert found == {0: ["gpl"], 1: ["mit"], 2: []}


def test_one_word_tells_licenses_apart(spark):
    cc = "This work is licensed under a Creative Commons Attribution%s 4.0 International License."
    gpl = "This work is licensed under the GNU General Public License, version %d."
    texts = {cc % "": ["cc-by"], cc % "-NonCommercial": ["cc-by-nc"], cc % "-ShareAlike": ["cc-by-sa"],
             gpl % 2: ["gpl"], gpl % 3: ["gpl-3"], f"Some words stand before the notice. {gpl % 3} And after it.": ["gpl-3"],
             (gpl % 3).replace(", ", ",\n"): ["gpl-3"], f"{cc % '-ShareAlike'}\n{cc % ''}": ["cc-by", "cc-by-sa"],
             f"{cc % ''} {cc % '-NonCommercial'}": ["cc-by", "cc-by-nc"],
             "Licensed under the Educational Community License, Version 2.0; you may not use this file except in "
             "compliance with the License.": []}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: [n.label for n in r.notices] for r in license_scan.scan_licenses(df).collect()} == texts


def test_plain_numbers_are_no_personal_data(spark):
    rng = random.Random(1)
    number = lambda: str(rng.randrange(1000, 10000))  # made-up tables, long rows and short ones
    tables = [" ".join(number() for _ in range(400)), "\n".join(" ".join(number() for _ in range(10)) for _ in range(60))]
    text = "paid by card 4111 1111 1111 1111 12 27 and then left"  # a made-up card number
    df = spark.createDataFrame([(t,) for t in [*tables, text]], "text string")
    assert len(personal_data.candidates(tables[0])) > 10
    found = {r.text: [r.text[s.start:s.end] for s in r.spans] for r in personal_data.find_personal_data(df).collect()}
    assert found[tables[0]] == [] and found[tables[1]] == []
    assert any(s.startswith("4111 1111 1111 1111") for s in found[text])


def test_strict_patterns_match_their_regular_expressions():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
                "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    holds = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
             "card": lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m)), "phone": lambda m: 9 <= len(digits(m)) <= 15}
    rng = random.Random(8)
    parts = [*"0123456789" * 2, *" .-+()@a_", "12.3.255.4", "4111111111111111", "4111 1111 1111 1111", "+1 212 555 0100", "x@y.zz"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 16)))
        expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if holds[k](m[0])]
        assert personal_data.base_spans(text) == expected, text


def test_related_licenses_are_told_apart(spark):
    cc = "This work is licensed under a Creative Commons Attribution%s 4.0 International License."
    gnu = "This work is licensed under the GNU %s Public License, version 3."
    texts = {gnu % "General": "gpl-3", gnu % "Lesser General": "lgpl-3", gnu % "Affero General": "agpl-3",
             (gnu % "Lesser General").replace(", version 3", ""): "lgpl", (gnu % "Affero General").replace(", version 3", ""): "agpl",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation": "lgpl",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
             "Public License as published by the Free Software Foundation": "agpl", "Released under the BSD License.": "bsd"}
    for words, short in (("", ""), ("-ShareAlike", "-sa"), ("-NonCommercial", "-nc"), ("-NoDerivatives", "-nd"),
                         ("-NonCommercial-ShareAlike", "-nc-sa"), ("-NonCommercial-NoDerivatives", "-nc-nd")):
        texts[cc % words] = texts[f"Licensed under CC BY{short.upper()} 4.0."] = f"cc-by{short}"
    df = spark.createDataFrame([(t,) for t in texts] + [("As said. " + t + " More follows.",) for t in texts], "text string")
    for r in license_scan.scan_licenses(df).collect():
        text = r.text.removeprefix("As said. ").removesuffix(" More follows.")
        assert [n.label for n in r.notices] == [texts[text]], r.text
