"""Rearranged texts against a regular expression over whole texts. All texts are made up for the tests."""

import hashlib
import random
import re

from chairlift.llm import fill_in_middle
from pyspark.sql import functions as F


def texts():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeXYZ") for _ in range(rng.randint(1, 9)))
    shared = " ".join(word() for _ in range(900))
    made = [None, "", "a", " ", "é", "a <P> mark", "<", "<S", "ab\x00c\r\n", "a" * 200000, " " * 70000, "日本 x語" * 3000]
    made += ["".join(rng.choice(["é", " ", "\n", word(), "😀", "7", "<"]) for _ in range(rng.randint(1, 3000))) for _ in range(60)]
    return made + [word() + shared[rng.randrange(2000):] + word() for _ in range(60)]


def test_cuts_lie_between_units_and_texts_are_restored(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(None, "one two", "x"), (20, texts()[20], "x")]
    out = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string"))
    out = out.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(out) == len(rows) and {r.form for r in out} == {"plain", "psm", "spm"}
    for row in out:
        text = "one two" if row.doc_id is None else texts()[row.doc_id] or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        one, two, plain, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
        assert row.n == len(units) and row.back == text
        if not text or plain % 100 >= 90 or re.search("<[PSM]>", text):
            assert (row.form, row.prefix_chars, row.middle_chars, row.output) == ("plain", None, None, text)
            continue
        a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        assert (row.prefix_chars, row.middle_chars) == (len(prefix), len(middle))
        assert row.form == ("spm" if order % 100 < 20 else "psm")
        assert row.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if row.form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_shared_chunks_are_summed_up_once():
    shared = " ".join(f"word{k * k}" for k in range(20000)).encode()
    summaries = fill_in_middle.Summaries()
    for text in (shared, b"another start " + shared):
        ends = fill_in_middle.chunk_ends(fill_in_middle.np.frombuffer(text, fill_in_middle.np.uint8))
        known = len(summaries.known)
        assert fill_in_middle.Outline(text, ends[ends >= 16].tolist(), summaries).units[-1] == len(fill_in_middle.UNIT.findall(text))
    assert known > 100 and len(summaries.known) - known <= 2


def test_no_documents(spark):
    assert fill_in_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
