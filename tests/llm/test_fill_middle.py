"""Fill-in-the-middle texts against a plain version, and back again."""

import hashlib
import random
import re

from daybook.llm import fill_middle as fm


def plain_version(text, key, seed=42):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    rng = random.Random(3)
    parts = [*" \n\tab<>PSM", "é", "漢", "<P>", "  ", "word", "\x0b"]  # made-up texts, some nearly holding a marker
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 14))), "clash") for i in range(2000)]
    rows += [(None, "no key", None), (None, None, None), (7, "one two three", "clash"), (7, "one two three", "clash"),
             (9001, "x" * 700_000, None), (9002, "some words " * 80_000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, restored string")
    done = fm.restore_texts(fm.rearrange_texts(docs)).collect()
    assert len(done) == len(rows)
    for r in done:
        text = r.text or ""
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.rearranged) == plain_version(text, r.doc_id)
        assert r.restored == text


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert fm.restore_texts(fm.rearrange_texts(docs)).collect() == []
