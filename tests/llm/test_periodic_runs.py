"""Runs of repeated words against a plain search over all periods, on small made-up texts."""

import random

from quantlake.llm.periodic_runs import collapse_runs, run_digests

SCHEMA = "doc_id long, text string, runs string, row int"


def plain_runs(words):
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(24, 3 * period):
                found.setdefault((i, j + period - i), period)  # the smallest period of a stretch comes first
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    """Made up for the test: random words with periodic stretches of many periods, some nested or side by side."""
    rng = random.Random(5)
    letters = lambda n, kinds: [str(rng.randrange(kinds)) for _ in range(n)]
    texts = [None, "", " \t\n", "a", "a " * 23, "a " * 24, "a\tb " * 12 + "\x0ba", "x " * 3000]
    for _ in range(150):
        words = letters(rng.randrange(40), 4)
        for _ in range(rng.randrange(4)):
            root = letters(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 64, 100]), rng.choice([2, 50]))
            stretch = root * 9
            words += stretch[: int(len(root) * rng.uniform(2.5, 8))] + letters(rng.randrange(30), 3)
        texts.append(" ".join(words))
    nested = (["a"] * 30 + ["b"]) * 5
    return [*texts, " ".join(nested * 4), " ".join(nested + letters(500, 2) * 4 + ["a"] * 100)]


def test_runs_equal_a_plain_search(spark):
    texts = made_up_texts()
    big = 2**60 + 1
    docs = spark.createDataFrame([(big + i, text, "x", 1) for i, text in enumerate(texts)] + [(None, "a " * 30, "x", 1)] * 2, SCHEMA)
    out = {r.doc_id: r for r in collapse_runs(docs.repartition(3)).collect()}
    assert len(out) == len(texts) + 1
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = plain_runs(words)
        assert [tuple(run) for run in out[big + i].runs] == expected, text
        assert out[big + i].text == plain_collapse(words, expected)
    assert out[None].text == "a"


def test_digests_name_the_most_periodic_run(spark):
    text = "a b c " * 10 + "z " + "d e " * 15 + "y " + "f g " * 15
    rows = {r.doc_id: r for r in run_digests(spark.createDataFrame([(1, text, "", 0), (2, None, "", 0), (2, None, "", 0)], SCHEMA)).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (3, 31, 30, 2, 15000)
    assert (rows[2].n_runs, rows[2].start, rows[2].exponent_milli) == (0, None, None)
    assert rows[2].runs_sha256 == rows[2].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert run_digests(spark.createDataFrame([], SCHEMA)).count() == 0
