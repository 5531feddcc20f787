"""The corpus operators against brute-force versions, on small rows with odd cases.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import (
    contamination,
    language_id,
    language_model,
    licenses,
    line_quality,
    near_duplicates,
    page_text,
    repeated_text,
    sharding,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Columns whose names an operator might use itself.
CLASHING = "doc_id long, text string, source string, shard int, score double, removed string, found string, size int"


def prose(seed: int, words: int) -> str:
    """Varied made-up words, the same for a seed."""
    x, out = seed * 7919 + 17, []
    for _ in range(words):
        x = (x * 1103515245 + 12345) % 2**31
        out.append("".join("aeioulnrst"[int(c)] for c in str(x % 99991)))
    return " ".join(out)


LONG = prose(1, 4000)
TEXTS = [
    prose(2, 60),
    prose(2, 60),
    prose(2, 59) + " changed",
    prose(3, 40) + "\n" + prose(4, 40),
    prose(5, 30) + " " + prose(4, 40) + " tail",
    None,
    "",
    "   \n\t ",
    "one",
    "ONE",
    "ünï çödé 字 " * 30,
    "%%% ### $$$",
    "again and again and " * 40,
    LONG,
    LONG[3000:9000],
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"host{i % 2}", len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_shards_share_the_mixture(spark):
    rows = spark.range(1003).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("big")).when(F.col("id") % 2 == 0, F.lit("small")).alias("source")
    )
    found = sharding.interleave_shards(rows.unionByName(rows.limit(1)), shards=8).collect()
    by_shard = {k: sorted(r["slot"] for r in found if r["shard"] == k) for k in range(8)}
    assert len(found) == 1004 and {len(v) for v in by_shard.values()} <= {125, 126}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    for source in ("big", "small", None):
        counts = Counter(r["shard"] for r in found if r["source"] == source)
        assert len(counts) == 8 and max(counts.values()) - min(counts.values()) <= 2


def test_benchmark_matches_equal_a_direct_search(spark, documents, empty):
    items = [
        (1, prose(4, 40)), (2, "one"), (3, None), (4, "…"), (None, prose(2, 20)), (6, prose(9, 13)), (7, "again and again"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def direct(text):
        words = [w.decode() for w in contamination.words_of(text)]
        hit, found = set(), set()
        for name, item in items:
            terms = [w.decode() for w in contamination.words_of(item)]
            size = min(13, len(terms))
            windows = {tuple(terms[i : i + size]) for i in range(len(terms) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if size and tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add("" if name is None else str(name))
        return len(words), len(hit), sorted(found)

    for limit in (contamination.WORDS_PER_PASS, 30):  # one pass, and one for each few items
        matched = contamination.match_benchmark(documents, benchmark, words_per_pass=limit)
        got = {r["doc_id"]: (r["n_words"], r["hits"], r["hit_items"]) for r in matched.withColumn("hits", contamination.hit_words()).collect()}
        assert got == {i: direct(t) for i, t in enumerate(TEXTS)}
    assert contamination.match_benchmark(empty, benchmark).count() == 0
    cleaned = {r["doc_id"]: r["text"] for r in contamination.without_benchmark(documents, benchmark).collect()}
    assert cleaned[4].strip().startswith(prose(5, 30)) and cleaned[4].endswith("tail") and len(cleaned[4]) < len(TEXTS[4])
    assert cleaned[13] == LONG and 8 not in cleaned


def test_quality_measures_equal_a_direct_count(documents, empty):
    for r in line_quality.text_measures(documents).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (r["n_words"], r["n_repeat_words"], r["word_chars"]) == (len(words), len(covered), sum(map(len, words)))
    assert line_quality.keep_good_documents(empty).columns == empty.columns


def test_only_boilerplate_lines_go(spark):
    notice = "subscribe to our weekly letter now and never miss a story again"
    rows = [(i, prose(100 + i, 30) + "\n" + notice, "h") for i in range(30)]
    rows += [(100 + i, prose(7, 12) + "\n" + prose(8, 30), "h") for i in range(30)]  # copies aren't boilerplate
    rows += [(200, notice, "h"), (201, notice, "other")]
    kept = {r["doc_id"]: r["text"] for r in line_quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(kept[i] == prose(100 + i, 30) for i in range(30))
    assert all(kept[100 + i] == rows[30][1] for i in range(30))
    assert 200 not in kept and kept[201] == notice


def test_boilerplate_is_found_on_short_pages_and_beside_copies(spark):
    notice, footer = prose(60, 22), prose(61, 8)
    rows = [(i, f"page {i} moved\n{notice}", "short") for i in range(100)]
    rows += [(1000 + i, f"{prose(200 + i, 30)}\n{prose(400 + i, 20)}\n{footer}", "copied") for i in range(40)]
    rows += [(2000 + i, f"{prose(62, 30)}\n{prose(63, 20)}\n{footer}", "copied") for i in range(100)]
    # Near copies, some with a changed longest line.
    rows += [(3000 + i, f"{prose(64, 30)} {i if i % 5 == 0 else 0}\n{prose(65, 20)}\n{prose(66, 10)}", "near") for i in range(100)]
    kept = {r["doc_id"]: r["text"] for r in line_quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {i: text.removesuffix("\n" + footer) for i, text, host in rows if host != "short"}


def test_near_duplicates_equal_an_exact_join(documents, empty):
    sets = {}
    for i, text in enumerate(TEXTS):
        w = words_of(text)
        sets[i] = {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.find_near_duplicates(documents, shingle=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), label[i]) for i in sets}
    assert near_duplicates.find_near_duplicates(empty).count() == 0


def test_a_large_group_of_near_copies_is_one_component(spark):
    base = prose(50, 200).split()
    rows = [(i, " ".join("x" + str(i) if k == i * 7 % 200 or k == i * 13 % 200 else w for k, w in enumerate(base))) for i in range(150)]
    found = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r["doc_id"] for r in found.collect()] == [0]


@pytest.mark.parametrize("changes", [lambda i: 4 + i % 6, lambda i: 9 if i % 100 else 2])
def test_near_copies_without_a_clean_original_equal_an_exact_join(spark, changes):
    base, rng, count = prose(50, 200).split(), random.Random(5), 1000
    texts = []
    for i in range(count):
        words = list(base)
        for k in rng.sample(range(200), changes(i)):
            words[k] = f"x{i}y{k}"
        texts.append(" ".join(words))
    sets = [set(zip(w, w[1:])) for w in map(str.split, texts)]
    label = list(range(count))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in itertools.combinations(range(count), 2):
        common = len(sets[a] & sets[b])
        if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((top(a), top(b)))
            label[high] = low
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), shingle=2)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: top(i) for i in range(count)}


@pytest.mark.parametrize("shingle", [2, 5])
def test_no_link_is_lost_in_a_large_node_of_unlike_members(spark, shingle):
    texts = [prose(1000 + i, 40) for i in range(400)]
    pairs = [(i, 399 - i) for i in range(0, 200, 10)]
    for a, b in pairs:
        texts[b] = texts[a] + " end"
    members = spark.createDataFrame([(0, 1, i, 400) for i in range(400)], "tree int, node long, id long, met long")
    documents = spark.createDataFrame(enumerate(texts), "id long, text string")
    unlinked = spark.createDataFrame([], "id long, component long")
    found = near_duplicates._joined_in_large_nodes(unlinked, members, documents, shingle, 0.8)
    assert {(r["component"], r["id"]) for r in found.collect() if r["id"] != r["component"]} == set(pairs)


def test_components_follow_long_chains(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in near_duplicates.components(links).collect()} == {0}


def test_repeats_equal_a_direct_search(documents, empty):
    data = [(t or "").encode() for t in TEXTS]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for r in repeated_text.remove_repeated(documents).collect():
        d = data[r["doc_id"]]
        gone = {j for i in range(len(d) - 199) if seen[d[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(r["left"]) == bytes(b for j, b in enumerate(d) if j not in gone)
        assert sum(x["end"] - x["begin"] for x in r["removed"]) == len(gone)
    assert repeated_text.without_repeats(empty).columns == empty.columns


def test_language_model_is_normalised_and_beats_frequencies(spark, empty):
    rows = [(i, prose(i % 40, 50) if i % 2 else " ".join(["the", "old", "house"] * 20)) for i in range(200)]
    rows += [(200, None), (201, "neverseen words")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score_documents(documents, F.col("doc_id") % 5 > 0).collect()
    counts = Counter(w for i, t in rows if i % 5 for w in [*words_of(t), ""])
    total, distinct = sum(counts.values()), len(counts)
    for r in found:
        tokens = [*words_of(dict(rows)[r["doc_id"]]), ""]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert (r["n_tokens"], r["train_tokens"]) == (len(tokens), total) and math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert r["n_known"] == sum(counts[w] > 0 for w in tokens)
    held = [r for r in found if r["doc_id"] % 5 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    by_text = {}
    for r in found:
        assert math.isclose(by_text.setdefault(dict(rows)[r["doc_id"]] or "", r["score"]), r["score"], rel_tol=1e-6)
    assert language_model.score_documents(empty, F.lit(True)).count() == 0


def test_chances_of_the_next_word_add_up_to_one():
    rng = np.random.default_rng(1)
    first, second = rng.integers(0, 5, 3000), rng.integers(0, 5, 3000)
    found = first + second
    model = language_model.LogBilinearModel(5, np.bincount(found))
    squares = np.ones(len(model.vectors), np.float32)
    for _ in range(50):
        model.train(first, second, found, squares, rng, 0.1)
    sums = model.log_sums(block=3)
    for a, b in itertools.product(range(5), repeat=2):
        chances = np.exp(model.log_chances(np.full(9, a), np.full(9, b), np.arange(9), sums))
        assert abs(chances.sum() - 1) < 1e-4
        assert chances[a + b] > 1 / 9


def test_words_with_equal_endings_are_told_apart(spark):
    """The texts are made up; both words before "lake" are equally frequent."""
    rows = [(i, "red boating lake" if i % 2 else "blue hunting wood", "x") for i in range(400)]
    rows += [(1000, "red boating lake", "x"), (1001, "red hunting lake", "x"), (1002, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    scored = language_model.score_documents(documents, F.col("doc_id") < 1000)
    assert scored.columns == ["doc_id", "text", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    score = {r["doc_id"]: r["score"] for r in scored.filter("doc_id >= 1000").collect()}
    assert score[1000] > score[1001] + 0.5
    unlearned = language_model.score_documents(documents, F.lit(False)).first()
    assert (unlearned["n_known"], unlearned["train_tokens"], unlearned["base_score"]) == (0, 0, 0.0)


def test_languages_are_told_apart(spark, documents, empty):
    words = {"aa": ["gato", "perro", "casa", "luna"], "bb": ["schule", "hund", "strasse", "mond"]}
    rows = [(i, lang, " ".join(w[(i * k) % 4] for k in range(1, 30))) for i in range(60) for lang, w in words.items()]
    network = language_id.train_network(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    tests = [(1, "luna casa gato perro luna casa"), (2, "der hund und die schule mond"), (3, None), (4, "12 %"), (5, "")]
    found = language_id.identify(spark.createDataFrame(tests, "doc_id long, text string"), network).collect()
    assert [r["lang_pred"] for r in found] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found)
    nothing = language_id.identify(documents, language_id.train_network(empty))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_main_text_of_pages(spark):
    story = "the man of the house was in the town and it is said that he had to go to the sea. " * 4
    pages = {
        "<nav><a>Home</a></nav><article><h1>T</h1><p>a &lt;b&gt;\n  c<br>d<p>e</article><footer>f</footer>": "T\na <b> c d\ne",
        "<article><p>x</p><div class='comments'><p>no</p></div><aside>no</aside><script>var a='</p>'</script></article>": "x",
        f"<div class=ad>buy</div><div><p>{story}</p><p>Short.</p></div><div id='cookie-notice'>ok</div>": f"{story.strip()}\nShort.",
        "": "",
    }
    rows = spark.createDataFrame([(k,) for k in [*pages, None]], "html string")
    assert [r["text"] for r in page_text.extract_text(rows).collect()] == [*pages.values(), ""]


@pytest.mark.parametrize(
    "page",
    [
        "<body class='single-post right-sidebar'><article><p>{}</p></article></body>",
        "<body class='sidebar'><main class='content has-comments'><p>{}</p></main></body>",
        "<div class='content share'><article class='notice'><p>{}</p></article></div>",
        "<body class=header><div class='post has-comments'><p>{}</p></div><div class='comments'><p>{}</p></div></body>",
        "<div class=related><article>no</article></div><main><article><p>{}</p><article class=comments>no</article></article></main>",
    ],
)
def test_class_names_never_exclude_the_article(page):
    story = ("the man of the house was in the town and it is said that he had to go to the sea. " * 4).strip()
    assert page_text.main_text(page.replace("{}", story, 1).replace("{}", "no")) == story


def test_linked_text_stays_in_an_article():
    page = (
        "<article><p>See the <a>full report</a> for details.</p><p>Read <a>what the old man of the town said about the sea and the house</a> now.</p>"
        "<ul><li><a>Home</a></li><li><a>News</a> | <a>Sport</a></li></ul></article>"
    )
    assert page_text.main_text(page) == (
        "See the full report for details.\nRead what the old man of the town said about the sea and the house now."
    )


def test_names_and_values_that_mean_nothing_keep_the_text():
    said = "the man of the house said that it was in the town and he had to go to the sea"
    for page, text in {
        f"<article><p>{said}</p><section id='discussion'><p>{said}</p></section></article>": f"{said}\n{said}",
        f"<article><h1 class='header'>Title</h1><p>{said}</p></article>": f"Title\n{said}",
        "<article><p>We walked to <a title='The hidden valley'>the valley</a> today.</p></article>": "We walked to the valley today.",
        f"<article><h2><a>A linked title</a></h2><p><a>{said}</a></p><p><a>Home</a> | <a>News</a></p></article>": f"A linked title\n{said}",
        f"<form><div><article><p>{said}</p></article></div></form>": said,
        f"<article class='w-full hidden md:block'><p>{said}</p><p hidden>no</p><p style='display: none'>no</p></article>": said,
        f"<article><p>{said}</p><section id='comments'><p>no</p></section></article>": said,
    }.items():
        assert page_text.main_text(page) == text


def test_deeply_nested_pages_take_no_longer_than_long_ones():
    begin = time.process_time()
    assert page_text.main_text("<article>" + "<div>" * 100_000 + "text" + "</div></b></i>" * 100_000) == "text"
    assert time.process_time() - begin < 20


def test_languages_are_learned_from_the_whole_text(spark):
    # Every text opens with the same long made-up header; only what follows tells the languages apart.
    header = "lorem ipsum dolor sit amet " * 60
    words = {"aa": ["gato", "perro", "casa", "luna"], "bb": ["schule", "hund", "strasse", "mond"]}
    rows = [(i, lang, header + " ".join(w[(i * k) % 4] for k in range(1, 900))) for i in range(60) for lang, w in words.items()]
    network = language_id.train_network(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert [p for p, _ in network.predict(["luna casa gato perro luna casa", "hund schule mond strasse hund"])] == ["aa", "bb"]


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [
        ("a/LICENSE", "The MIT License (MIT)"), ("a/b/x.py", "code"), ("a/b/c/COPYING", "GNU General Public License Version 3, 29 June 2007"),
        ("a/b/c/d/y.py", None), ("a/b/w.py", "Licensed under CC BY-NC 4.0. And more words."), ("z.py", ""), (None, "MIT License"),
    ]
    found = licenses.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: r["licence"] for r in found} == {
        "a/LICENSE": "MIT", "a/b/x.py": "MIT", "a/b/c/COPYING": "GPL-3.0", "a/b/c/d/y.py": "GPL-3.0", "a/b/w.py": "CC-BY-NC-4.0",
        "z.py": None, None: None,
    }


def test_usual_headers_name_their_licence(spark):
    gpl = (
        "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.\n#\n# More.\nimport os\n"
    )
    isc = (
        "Copyright (c) 2020, Someone\n\nPermission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby\n"
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    )
    bsd = "Copyright 2020 Someone. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    wanted = {
        "// SPDX-License-Identifier: MIT": "MIT", "/* SPDX-License-Identifier: Apache-2.0 */": "Apache-2.0", "# SPDX-License-Identifier: Zlib": "Zlib",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007": "AGPL-3.0",
        "Creative Commons Attribution 4.0 International": "CC-BY-4.0", gpl: "GPL-2.0", gpl.replace("version 2", "version 3"): "GPL-3.0",
        isc: "ISC", bsd: "BSD-3-Clause", "(c) Someone. All rights reserved.": "Proprietary", "GNU General Public License Version 2, June 1991": "GPL-2.0",
    }
    files = spark.createDataFrame([(f"{i}/x", text) for i, text in enumerate(wanted)], "path string, text string")
    found = {r["path"]: r["licence"] for r in licenses.scan_licences(files).collect()}
    assert found == {f"{i}/x": licence for i, licence in enumerate(wanted.values())}
    assert licenses.scan_licences(files.limit(0)).count() == 0


def test_clashing_columns_pass_through(spark):
    rows = spark.createDataFrame([(1, prose(1, 40), "h", 5, 0.5, "r", "f", 3), (2, None, None, None, None, None, None, None)], CLASHING)
    benchmark = spark.createDataFrame([(1, "nothing here")], "item_id long, text string")
    for stage in (
        line_quality.keep_good_documents, near_duplicates.keep_one_of_each, repeated_text.without_repeats,
        lambda d: contamination.without_benchmark(d, benchmark),
    ):
        out = stage(rows)
        assert out.columns == rows.columns
        assert tuple(out.filter("doc_id = 1").first()) == tuple(rows.first())
    assert sharding.interleave_shards(rows, 2).count() == 2
