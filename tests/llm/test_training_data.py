"""Each operator against brute force on small rows that hold nulls, repeats, ties and clashing names.

All texts, credentials, addresses and labels are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from propensity.llm import mixing, quality, repeats, secrets, simhash, toxicity, urls, vectors

VOCABULARY = [f"w{i}" for i in range(40)]


def some_words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(VOCABULARY) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, an empty and a very long text, a repeated row and clashing columns."""
    rows = [(1, "a b c", "s", "x", 1), (None, "a b c", None, "x", 2), (2, None, "s", None, 3), (3, "", "t", "x", None)]
    rows += [(4, "same text here", "s", "x", 4)] * 2 + [(5, "long " * 50_000, "s", "x", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, version string, mix_slot int")


def test_every_operator_takes_odd_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(1, 1), (4, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    index = toxicity.fit_index(odd, labels)
    for table, n in ((odd, 7), (odd.limit(0), 0)):
        assert toxicity.score_toxicity(table, index).count() == n
        assert simhash.near_duplicates(table).count() == n
        assert secrets.scan_secrets(table).count() == n
        assert secrets.redact_secrets(table).count() == n
        assert mixing.mix_sources(table).count() == n
        assert repeats.remove_repeats(table).count() == n
        assert quality.judge_quality(table).count() == n
    assert all(r.toxicity == 0 for r in toxicity.score_toxicity(odd, toxicity.fit_index(odd, labels.limit(0))).collect())


def test_columns_of_any_name_stay_as_they_are(spark):
    names = ["frame", "per_frame", "before", "ranges", "live", "secret_id", "kept", "best", "mix_slot", "document", "page", "row", "key"]
    rows = [(i, f"text number {i} password=hunter2{i}", "s", "http://a.com/", *range(len(names))) for i in range(3)]
    columns = ["doc_id", "text", "source", "url", *names]
    table = spark.createDataFrame(rows, columns)
    listed = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    for found in (
        mixing.in_mix_order(table), secrets.redact_secrets(table), simhash.keep_one_each(table), urls.judge_urls(table, listed)
    ):
        assert found.columns[: len(columns)] == columns
        assert [r[4 : len(columns)] for r in found.collect()] == [tuple(range(len(names)))] * 3


@pytest.mark.parametrize("window", [4, 15])
def test_repeats_equal_brute_force(spark, window, monkeypatch):
    rng = random.Random(window)
    passage = some_words(rng, 40)
    texts = {}
    for i in range(120):
        a, b = rng.randint(0, 15), rng.randint(20, 40)
        texts[i] = some_words(rng, rng.randint(0, 20)) + passage[a:b] + ["of"] * (30 * (i % 7 == 0)) + some_words(rng, 5)
    first: dict[tuple, int] = {}
    for i, text in texts.items():
        for a in range(len(text) - window + 1):
            first.setdefault(tuple(text[a : a + window]), i)
    expected = {}
    for i, text in texts.items():
        gone = {a + k for a in range(len(text) - window + 1) if first[tuple(text[a : a + window])] < i for k in range(window)}
        expected[i] = (len(text), len(gone), " ".join(w for k, w in enumerate(text) if k not in gone))
    documents = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    for frequent in (False, True):  # with and without triples that count as frequent
        cells = (np.arange(1 << 15) % 8 > 0) & frequent
        monkeypatch.setattr(repeats, "frequent_cells", lambda *_, cells=cells: (cells, 1000))
        found = repeats.remove_repeats(documents, window).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected


def test_simhash_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)  # so that groups are split
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(30)]
    marks = {0}
    for mark in base:
        for _ in range(12):
            mark ^= sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 5))})
            marks.add(mark)
    marks = sorted(marks)
    component = list(range(len(marks)))
    for _ in marks:
        for i, x in enumerate(marks):
            near = [component[j] for j, y in enumerate(marks) if (x ^ y).bit_count() <= 3]
            component[i] = min(near)
    table = spark.createDataFrame([(i, simhash.signed(m)) for i, m in enumerate(marks)], "id long, fingerprint long")
    linked = {r.node: r.component for r in simhash.connected_components(simhash.near_links(table, 3)).collect()}
    assert [linked.get(i, i) for i in range(len(marks))] == component


def test_fingerprint_by_hand(spark):
    text = "The quick\tbrown  Fox the quick brown"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    rows = [(1, text), (2, "Two words"), (3, " \n")]
    found = simhash.add_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == {
        1: expected, 2: xxhash.xxh64_intdigest("two words", 42), 3: 0
    }


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "copy of this"), (1, "copy of this"), (1, "copy of this"), (2, "another text"), (None, "copy of this")]
    kept = simhash.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept) == [1, 2]


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    found = [(c + rng.normal(size=6) * 0.25).tolist() for c in centres for _ in range(14)]
    found += [found[0]] * 5 + [[0.0] * 6, None, [1.0, None, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    table = spark.createDataFrame(list(enumerate(found)), "vec_id long, embedding array<double>")
    usable = [v is not None and None not in v and np.isfinite(v).all() and any(v) for v in found]
    units = np.array([np.array(v) / np.linalg.norm(v) if ok else np.zeros(6) for v, ok in zip(found, usable, strict=True)])
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    component = np.arange(len(found))
    for _ in found:
        component = np.array([min([component[i], *component[near[i]]]) for i in range(len(found))])
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(table).collect()}
    assert got == {i: (int(near[i].sum()), int(component[i])) for i in range(len(found))}


def test_mix_stays_within_one_block_of_the_weights(spark):
    counts = {"a": 900, "b": 300, None: 130}
    rows = [(i, s) for s, n in counts.items() for i in range(n)]
    weights = {"a": 3, "b": 2}
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), weights, block_rows=10)
    found = found.orderBy("mix_slot", "mix_place").collect()
    assert Counter(r.source for r in found) == counts
    blocks = sorted({(r.mix_slot, r.source) for r in found}, key=lambda x: x[0])
    assert len({slot for slot, _ in blocks}) == len(blocks)
    served: Counter = Counter()
    for n, (_, source) in enumerate(blocks[:72], 1):  # until the first source ends
        served[source] += 1
        assert all(abs(served[s] - n * w / 6) < 1 for s, w in (("a", 3), ("b", 2), (None, 1)))


def test_secrets_that_many_owners_hold_are_examples(spark):
    example, own = "password=hunter2hunter2", "é token: 'abcdef123456' x"
    rows = [(i, f"see {example} here", f"owner{i}") for i in range(4)] + [(9, own, "owner9"), (10, "secret=abc", "owner9")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.scan_secrets(documents).collect()}
    assert found[0] == [("assign", 4, 4 + len(example), True)]
    assert found[9] == [("assign", 2, 22, False)] and found[10] == []
    texts = {r.doc_id: r.text for r in secrets.redact_secrets(documents).collect()}
    assert texts[9] == "é [secret]' x" and texts[0] == rows[0][1] and texts[10] == "secret=abc"


def test_stop_words_count_by_their_share_however_they_are_spelt(spark):
    filler = [f"lorem{i}" for i in range(300)]
    texts = {
        " ".join(["At", *filler[:10]]): (1, True),
        " ".join(["De,", "«Pas.»", *filler[:10]]): (2, True),
        " ".join(["the", *filler]): (1, False),
        " ".join(f"THE!! LOREM{chr(65 + i)}!!" for i in range(20)): (20, False),
    }
    found = quality.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.n_stop_words, r.kept) for r in sorted(found, key=lambda r: r.doc_id)] == list(texts.values())


def test_long_keys_are_found_wherever_their_first_digit_or_letter_is(spark):
    keys = ["kQ" * 30 + "7" + "xZ" * 5, "58+31/" * 10 + "kQ", "kQ7" * 10]  # made up for the test
    rows = [(i, f"see {key} here", "owner") for i, key in enumerate([*keys, "kQ" * 30])]
    found = secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in found}
    assert spans == {**{i: [("opaque", 4, 4 + len(key))] for i, key in enumerate(keys)}, 3: []}


def test_longest_listed_address_decides(spark):
    listed = [("com", "/", "allow"), ("bad.com", "/x", "block"), ("a.bad.com", "/x", "allow")]
    cases = {
        "http://BAD.com/xy?q#f": ("bad.com", "/xy", "bad.com/x", "block"),
        "https://b.a.bad.com/x": ("b.a.bad.com", "/x", "a.bad.com/x", "allow"),
        "http://notbad.com/x": ("notbad.com", "/x", "com/", "allow"),
        "http://bad.com": ("bad.com", "", None, "allow"),
        "bad.com/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "h") for u in cases] * 2, "url string, host string")
    found = urls.judge_urls(pages, spark.createDataFrame(listed, "host string, path string, verdict string")).collect()
    assert len(found) == 2 * len(cases)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases


@pytest.mark.parametrize("words", [1, 1 << 10])
def test_addresses_equal_brute_force(spark, monkeypatch, words):
    """With one word the filter lets nearly all addresses through, and the join decides alone."""
    monkeypatch.setattr(urls, "LEAST_WORDS", words)
    rng = random.Random(words)

    def made(most: int) -> tuple[str, str]:
        return ".".join(rng.choice("ab") for _ in range(rng.randint(1, most))), "/" + "".join(rng.choice("x/") for _ in range(rng.randint(0, 3)))

    listed = {made(3): rng.choice(["allow", "block"]) for _ in range(25)}
    addresses = {f"http://{host}{path}?q" for host, path in (made(5) for _ in range(300))}
    found = urls.judge_urls(
        spark.createDataFrame([(a,) for a in addresses], "url string"),
        spark.createDataFrame([(*k, v) for k, v in listed.items()], "host string, path string, verdict string"),
        "none",
    )
    for row in found.collect():
        fitting = [k for k in listed if f".{row.host}".endswith(f".{k[0]}") and row.path.startswith(k[1])]
        best = max(fitting, key=lambda k: (len(k[0] + k[1]), len(k[0]), k), default=None)
        assert (row.rule, row.verdict) == (("".join(best), listed[best]) if best else (None, "none"))


def test_base_counts_of_quality_equal_brute_force(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b ", "é\t", "#", "*x ", "\n", "\n\n", " ", "|>"]) for _ in range(rng.randint(0, 80))) for _ in range(150)]
    texts += ["one two three four five six\n" * 3, "same\nsame \nsame", ""]
    found = quality.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [line for line in texts[row.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[row.doc_id])), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected


def test_nearest_examples_are_exact_though_blocks_are_skipped(monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON", 20)
    monkeypatch.setattr(toxicity, "BLOCK", 8)
    rng = np.random.default_rng(4)
    # Ten kinds of texts: each draws most of its words from a few of its own.
    vectors = np.array([rng.random(200) * (rng.random(200) < np.where(np.arange(200) // 20 == i % 10, 0.5, 0.02)) for i in range(700)])
    vectors[:, 0] += 0.01
    example, term = np.nonzero(vectors)
    index = toxicity.ExampleIndex(
        np.arange(700), np.arange(700) % 2, np.arange(200), np.ones(200), example, term, vectors[example, term]
    )
    queries = rng.random((60, 200)) * vectors[:60].astype(bool)
    given = [(np.flatnonzero(q), q[q > 0] / np.linalg.norm(q)) for q in queries]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = queries / np.linalg.norm(queries, axis=1, keepdims=True) @ units.T
    for (at, found), expected in zip(index.search(given, 9), cosines, strict=True):
        assert found == pytest.approx(np.sort(expected)[::-1][:9], abs=2e-6)
        assert expected[index.ids[at]] == pytest.approx(found, abs=2e-6)
    assert index.cosines(given, 9)[1].mean() < 0.5


def test_scores_are_the_share_of_toxic_examples():
    rng = np.random.default_rng(7)
    chance = np.repeat([0.02, 0.5, 0.9], 800)  # three kinds of texts, each with words of its own
    example, term = np.repeat(np.arange(2400), 5), np.repeat(np.arange(3), 4000) * 10 + rng.integers(0, 10, 12_000)
    toxic = (rng.random(2400) < chance).astype(int)
    index = toxicity.ExampleIndex(np.arange(2400), toxic, np.arange(30), np.ones(30), example, term, np.ones(12_000))
    index.calibrate(2400)
    queries = [(np.arange(10) + 10 * kind, np.full(10, 10**-0.5)) for kind in range(3)]
    scores = [index.score(*found)[0] for found in index.search(queries, toxicity.NEIGHBOURS)]
    assert scores == sorted(scores) and scores[0] < 0.1 < scores[2]
    assert np.interp(index.votes, index.votes, index.shares).mean() == pytest.approx(toxic.mean(), abs=0.05)


def test_toxic_words_are_learned_and_held_out_texts_scored(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(some_words(rng, 60) + (["Nasty,"] if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.fit_index(documents, documents.where(~toxicity.held_out()).select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(documents, index).where(toxicity.held_out()).collect()
    assert len(scored) > 50 and all((r.toxicity >= toxicity.CUT) == bool(r.toxic) for r in scored)


def test_copy_of_an_example_finds_it_by_words_that_no_other_text_holds(spark):
    rows = [(i, f"calm {word} lines", 0) for i, word in enumerate(["garden", "weather", "kitchen", "harbour"])]
    rows += [(7, "rotten insults aimed at somebody", 1), (8, "Rotten insults, aimed at somebody!", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.fit_index(documents, documents.select("doc_id", "toxic"))
    found = {r.doc_id: r for r in toxicity.score_toxicity(documents, index).collect()}
    assert found[8].toxic_evidence == [7] and found[8].toxicity >= toxicity.CUT > found[0].toxicity
