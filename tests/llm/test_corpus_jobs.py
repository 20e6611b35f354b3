"""Corpus operators against plain computations on small tables; all texts are made up for the tests."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from retail_marts.llm import (
    byte_pairs,
    language_model,
    main_text,
    mixing,
    near_duplicates,
    nearest_vectors,
    quality_classifier,
    repetition,
    surrogates,
    token_counts,
)

ODD = [None, "", " \n\t ", "one", "a b c d", "Ünï cödé — 漢字   x", "x" * 5000, "it's  two  spaces\n\n\nend "]


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near copies, long and odd texts."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéz", k=draw.randint(2, 7))) for _ in range(400)]
    base = [" ".join(draw.choices(words, k=draw.randint(60, 300))) for _ in range(40)]
    long = " ".join(draw.choices(words, k=20_000))
    near = [re.sub(r"^\S+", str(i), base[0]) for i in range(12)] + [base[0] + f" tail {i}" for i in range(12)]
    return [*base, *base[:5], *near, long, *ODD, *ODD]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # Columns that share a name with what the operators add or use on their way.
    return frame.withColumns({name: F.lit("x") for name in ("block", "codes", "ids", "size", "score", "n_words", "takes", "kept")})


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_byte_pairs_match_the_tokenizer_and_round_trip(documents, texts, empty):
    ranks = byte_pairs.read_ranks()
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_pairs.decode_documents(byte_pairs.encode_documents(documents, ranks), ranks).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.ids == plain.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded).decode() == (texts[row.doc_id] or "")
        assert row.block == "x"
    assert byte_pairs.encode_documents(empty, ranks).count() == 0


def test_context_totals_match_plain_sums(documents, texts):
    lengths = [r.n_tokens for r in token_counts.token_lengths(documents, byte_pairs.read_ranks()).collect()]
    frame = documents.sparkSession.createDataFrame([(n,) for n in lengths], "n_tokens long")
    for row in token_counts.context_totals(token_counts.length_histogram(frame)).collect():
        assert row.truncated_tokens == sum(min(n, row.context_limit) for n in lengths)
        assert row.documents_cut == sum(n > row.context_limit for n in lengths)
        assert row.total_tokens == sum(lengths)


def test_language_model_matches_direct_formula(documents, texts, empty):
    held = documents.withColumn("held_out", F.col("doc_id") % 4 == 0)
    found = {r.doc_id: r for r in language_model.score_documents(held).collect()}
    read = [[*words_of(lower(t)), None] for t in texts]
    single, pairs = collections.Counter(), collections.Counter()
    for i, words in enumerate(read):
        if i % 4:
            single.update(words)
            pairs.update(zip(words, words[1:]))
    n, v, k = sum(single.values()), len(single), language_model.STRENGTH
    chance = lambda w: (single[w] + 1) / (n + v + 1)
    for i, words in enumerate(read):
        after = [(pairs[a, b] + k * chance(b)) / (single[a] + k) for a, b in zip(words, words[1:])]
        assert found[i].score == pytest.approx(sum(map(math.log10, [chance(words[0]), *after])))
        assert found[i].base_score == pytest.approx(sum(math.log10(chance(w)) for w in words))
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(single[w] > 0 for w in words))
    assert language_model.score_documents(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_near_duplicates_match_all_pairs(documents, texts, empty):
    sets = []
    for t in texts:
        w = words_of(lower(t))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:  # until labels settle
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[g] == g for g in group):
            break
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents).collect()}
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(group))
    assert all(r.n_shingles == len(sets[i]) and r.kept == (group[i] == i) for i, r in found.items())
    left = near_duplicates.drop_near_duplicates(documents.union(documents))
    assert left.columns == documents.columns
    twice = [i for i, s in enumerate(sets) if not s] * 2  # texts without words are never copies
    assert sorted(r.doc_id for r in left.collect()) == sorted([i for i, s in enumerate(sets) if s and group[i] == i] + twice)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_among_many_texts_of_one_template(spark):
    texts = []
    for i in range(300):  # twins have a similarity of 0.90, any other two texts of 0.86 at most
        for other in range(2):
            words = [f"word{k}" for k in range(200)]
            words[5 * (i % 39) + 4] = f"both{i}"
            words[5 * ((i + 1 + 2 * (i // 39) + other) % 39) + 4] = f"own{len(texts)}"
            texts.append(" ".join(words))
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 88)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(600)}


def test_members_of_one_large_group_are_compared_about_once(spark, monkeypatch):
    texts = [" ".join(f"word{k}" if k != 3 * i else f"own{i}" for k in range(240)) for i in range(80)]
    compared, confirmed = [], near_duplicates.confirmed

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return confirmed(pairs, sets, percent)

    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}
    assert sum(compared) < 2 * len(texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in near_duplicates.components(links).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_repetition_measures(documents, texts):
    for row in repetition.repetition_rules(documents).collect():
        text, words = texts[row.doc_id] or "", words_of(texts[row.doc_id])
        count = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if count[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words_of(x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(inside), len(lines) - len(set(lines)))
    prose = " ".join(f"word{i}" for i in range(100))
    assert repetition.judge(prose.encode())[-1] is True
    assert repetition.judge(f"{prose}\n{prose}".encode())[-1] is False  # half of it occurred before
    assert repetition.drop_repetitive(documents).columns == documents.columns


def test_mix_meets_targets(documents, texts, empty):
    rows = mixing.mix(documents, [1, 2, 3], block_words=100).collect()
    assert len(rows) == len(texts)
    taken, targets, sizes = collections.Counter(), {}, collections.Counter()
    for r in rows:
        assert r.size == len(words_of(texts[r.doc_id])) and r.taken <= 3 * r.size
        assert r.taken == sum(t.words for t in r.takes)
        taken[r.source] += r.taken
        sizes[r.source] += r.size
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for s, target in targets.items():
        assert taken[s] == math.floor(target + 1e-6) and target <= 3 * sizes[s]
    slots = [(t.slot, r.source) for r in rows for t in r.takes]
    assert all(len({s for x, s in slots if x == slot}) == 1 for slot, _ in slots[:50])  # a slot has one source
    assert mixing.mix(empty, [1, 2, 3]).count() == 0


def test_mixed_documents_keep_their_columns(documents):
    mixed = mixing.mixed_documents(documents, [1, 2, 3])
    assert mixed.columns == documents.columns
    assert {(r.size, r.takes) for r in mixed.collect()} == {("x", "x")}


def test_surrogates_keep_type_identity_and_distinctness(spark):
    people = [f"ann.{i}@mail.example.org" for i in range(30)]
    rows = [(i, f"Write to {p}, or Mrs. Anna Keller at +1 (206) 555-{1000 + i} from 10.0.0.{i}.") for i, p in enumerate(people)]
    rows += [(90, f"again {people[0]} and г-жа Анна Петрова"), (91, None), (92, "nothing here"), (93, ""), (93, "")]
    rows += [(94, "card 4111111111111111, password = hunter22xx")]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "test key")
    got = {r.doc_id: r.text for r in found.collect()}
    assert found.count() == len(rows)
    mails = [re.search(r"\S+@\S+\.com", got[i])[0] for i in range(30)]
    assert len(set(mails)) == 30 and not set(mails) & set(people) and mails[0] in got[90]
    names = {re.search(r"Mrs\. (\w+ \w+) at", got[i])[1] for i in range(30)}
    assert len(names) == 1 and names.pop().split()[0] in surrogates.FIRST_NAMES["female"]["latin"]
    assert re.search(r"г-жа ([а-яё]+) [а-яё]+$", got[90], re.I)[1] in surrogates.FIRST_NAMES["female"]["cyrillic"]
    assert all(re.search(r"\+1 \(\d{3}\) \d{3}-\d{4} from \d+\.\d+\.\d+\.\d+\.$", got[i]) for i in range(30))
    assert (got[91], got[92], got[93]) == (None, "nothing here", "")
    digits = [int(d) for d in re.search(r"card (\d{16}),", got[94])[1]]
    assert sum(digits[1::2]) + sum(2 * d - 9 * (d > 4) for d in digits[::2]) in range(0, 200, 10)
    assert "hunter22xx" not in got[94] and "password = " in got[94]


def test_surrogates_cover_secrets_of_any_length(spark):
    draw = random.Random(8)
    sign = lambda n, letters="abcdefghijkLMNOPQRS0123456789": "".join(draw.choices(letters, k=n))
    # Made-up secrets: a signed token, a key in hexadecimal digits and two access tokens.
    made = ["eyJ" + sign(6000), sign(4000, "0123456789abcdef"), "ghp_" + sign(900), "sk-" + sign(900)]
    rows = [(i, f"{'token = ' * (i == 0)}{s} end") for i, s in enumerate(made)]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "test key")
    for row in found.collect():
        before = rows[row.doc_id][1]
        assert len(row.text) == len(before) and row.text.endswith(" end") and row.n_replaced == 1
        assert not any(before[i : i + 12] in row.text for i in range(8, len(before) - 16))


def test_surrogates_keep_one_surname_for_a_large_family(spark):
    names = ["Mr Smith", "Mrs Smith", *[f"Mr {a}{b} Smith" for a in "BCDFGHKL" for b in ("ab", "ed", "il", "on", "um")]]
    found = surrogates.replace_personal_data(spark.createDataFrame([(n,) for n in names], "text string"), "test key")
    texts = [r.text for r in found.collect()]
    assert len({t.split()[-1] for t in texts}) == 1 and "Smith" not in texts[0]
    assert len(set(texts)) == len(names)


def test_surrogates_cover_names_repeated_without_a_title(spark):
    rows = [(0, "Keller? Mrs Anna Keller called. Anna Keller said that Keller's car, not Kellerman's, was Mr Keller's."), (1, "Anna Keller")]
    rows += [(2, "Mr Alex Keller and Mrs Alex Keller: Alex Keller")]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "test key")
    got = {r.doc_id: r for r in found.collect()}
    first, last = re.search(r"Mrs (\S+) (\w+) called", got[0].text).groups()
    assert got[0].text == rows[0][1].replace("Keller ", f"{last} ").replace("Keller'", f"{last}'").replace("Keller?", f"{last}?").replace("Anna", first)
    assert got[0].n_replaced == 5 and got[1].text == "Anna Keller"  # no title in that text tells that it is a person
    assert "Alex" not in got[2].text and "Keller" not in got[2].text


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = {i: v.tolist() for i, v in enumerate(draw.standard_normal((600, 16)))}
    for i in range(300, 340):
        vectors[i] = vectors[0]  # one very common vector
    odd = {700: None, 750: [0.0] * 16, 800: [float("nan")] * 16, 850: [None, *[1.0] * 15], 900: []}
    frame = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in nearest_vectors.nearest(frame, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    unit = np.array(list(vectors.values()))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        hits += len(set(np.lexsort((np.arange(600), -near))[:5]) & set(found[q]))
    assert set(found) == set(range(0, 600, 50)) and hits >= 0.9 * 60
    assert found[0] == [300, 301, 302, 303, 304] and found[300] == [0, 301, 302, 303, 304]


def test_nearest_vectors_are_found_in_a_table_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LEAST_ROWS", 4)
    monkeypatch.setattr(nearest_vectors, "MOST_ROWS", 32)
    assert nearest_vectors.window(6000) == (32, 3)
    unit = nearest_vectors.unit_length(np.random.default_rng(6).standard_normal((6000, 32)))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors.nearest(frame, "vec_id % 100 = 0").collect()}
    near = {(q, int(i)) for q in range(0, 6000, 100) for i in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(found & near) >= 0.9 * len(near)


def test_neighbour_windows_grow_with_the_table():
    for n in (0, 1, 600, 51_282, 3_000_000, 10**9):
        rows, reach = nearest_vectors.window(n)
        assert rows <= 16384 and (2 * reach + 1) * rows >= 0.03 * n


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(nearest_vectors.hilbert_keys(cells, bits=3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_main_text_of_odd_pages(spark):
    pages = [
        None,
        "",
        "<html><nav><a>Home</a></nav><div class='ad'>Buy!</div><article><h1>A &amp; B</h1><p><b>First  line.<br><p>Next,"
        " <i>one</i>.<aside>More</aside></p><form>Name</form><div class='comments'>Nice!</div></article><footer>(c)</footer>",
        "<body><div id=menu><p>Home</p></div><div><h1>Title</h1><p>Long text, with signs, and so on.</p><p>And more, here.</p>"
        "</div><script>var a='<p>no</p>'</script><!-- <p>no</p> --></body>",
        "<article><p>cut off <b",
    ]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(frame).collect()}
    assert found[0] == found[1] == ""
    assert found[2] == "A & B\nFirst line.\nNext, one."
    assert found[3] == "Title\nLong text, with signs, and so on.\nAnd more, here."
    assert found[4] == "cut off"


PROSE = "<p>" + "Long text, with signs, and so on. " * 12 + "</p>"


def test_main_text_keeps_short_parts_of_an_article_without_its_element():
    short = "<h2>Part</h2><ul><li>one</li><li>two</li></ul><table><tr><td>3</td><td>4</td></tr></table>"
    for body in (f"<h1>Title</h1>{PROSE * 5}{short}", f"<h1>Title</h1><div>{PROSE * 5}</div><div>{short}</div>"):
        page = f"<body><div><a>Home</a></div><div>{body}</div><div><p>Imprint</p></div></body>"
        lines = main_text.main_text(page.encode()).split("\n")
        assert [x for x in lines if len(x) < 20] == ["Title", "Part", "one", "two", "3", "4"] and len(lines) == 11


def test_main_text_weighs_article_elements_by_their_text():
    article = f"<article><h2>Part</h2>{PROSE}</article>"
    both = main_text.main_text(f"<body><div>{article}{article}<article>More</article></div></body>".encode())
    assert [x[:4] for x in both.split("\n")] == ["Part", "Long"] * 2
    teaser = main_text.main_text(f"<body><div><h1>Title</h1>{PROSE * 3}</div><article>More</article></body>".encode())
    assert [x[:5] for x in teaser.split("\n")] == ["Title", *["Long "] * 3]


def test_classifier_finds_bad_passages(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(500)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    rows = [(i, prose(draw.randint(20, 300)), 1) for i in range(200)]
    rows += [(i, prose(80) + " " + " ".join(w.upper() + "!!" for w in prose(120).split()), 0) for i in range(200, 300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_classifier.learn(frame.where("doc_id % 3 > 0"))
    scored = quality_classifier.classify(frame.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r.predicted == r.label for r in scored]) > 0.95
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_classifier.classify(odd, model).collect())
    assert quality_classifier.learn(frame.limit(0)) is None

