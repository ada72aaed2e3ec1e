"""Corpus operators against brute force on small made-up rows, odd ones included."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadlens.llm import components, contamination, jobs, language, licences, line_windows, mixing, near_duplicates, quality, sanitisation, token_shards, url_rules
from roadlens.llm.shingles import shingle_set
from roadlens.llm.spans import matches
from roadlens.llm.wavelet import WaveletMatrix

SCHEMA = "doc_id long, text string, lang string, source string, kept string, id long, score string"
WORDS = [a + b for a in ("ba", "le", "mi", "to", "ru", "sha", "ko") for b in ("na", "vi", "ster", "do", "ling", "qua")]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list:
    """Made-up texts: prose, copies, edited copies, repeated lines, and empty, null, blank and very long ones."""
    base = [prose(k, 30 + 10 * k) for k in range(12)]
    edited = [" ".join("new" if k == 7 * j % 40 else w for k, w in enumerate(base[5].split())) for j in range(1, 9)]
    lines = "one line\ntwo line\nthree line\nfour line"
    odd = ["", None, " \n\t ", "single", "Émile 😀 naïve", lines, f"first\n{lines}\n\nlast", f"{lines}\n{lines}", "x" * 30_000, prose(99, 20_000), "1 " * 4_000]
    return [*base, *base[:4], *edited, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "xx", None if k % 3 else "s", "clash", -k, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(8, 40)]
    rows = [*chain, *star, *star, (5, 5), (None, 3)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(rows, "a long, b long"), "b", "a").collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 7 for k in range(7, 40)}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, texts, size):
    sets = [shingle_set(t or "", size) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = by_id(near_duplicates.near_duplicates(docs, size=size))
    assert {k: r["component_id"] for k, r in found.items()} == dict(enumerate(group))
    assert all(r["n_shingles"] == len(sets[k]) and r["kept"] == (group[k] == k) for k, r in found.items())


def test_estimate_is_close_to_the_true_similarity():
    draw = np.random.default_rng(3)
    for shared in (0, 300, 800, 1000):
        common, a, b = (draw.integers(0, 1 << 63, n, dtype=np.uint64) for n in (shared, 1000 - shared, 1000 - shared))
        rows = near_duplicates._registers(np.concatenate((common, a, common, b)), np.array([0, 1000, 2000]))
        size = np.array([1000.0])
        assert abs(near_duplicates.estimated_similarity(rows[:1], rows[1:], size, size)[0] - shared / (2000 - shared)) < 0.12


def test_quality_measures_equal_brute_force(docs, texts):
    found = by_id(quality.quality_rules(docs, docs.filter("doc_id < 12")))
    for k, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places: dict = {}
        for i in range(len(words) - 4):
            places.setdefault(tuple(words[i : i + 5]), []).append(i)
        covered = {i + j for at in places.values() if len(at) > 1 for i in at for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[k]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert all(found[k]["kept"] for k in range(12))


def test_quality_filter_carries_whole_rows(docs):
    kept = quality.quality_rules(docs, docs.limit(0), carry=True).filter("kept").select("row.*")
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_edited_benchmark_passages_are_found_and_clean_texts_are_not(spark, docs):
    items = [prose(1000 + k, 30) for k in range(5)]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, ""), (10, "short")], "item_id long, text string")
    leaks = [f"{prose(1, 50)}\n{x.upper()} {prose(2, 50)}" for x in items] + [f"{prose(3, 40)} {x[:60]}zz{x[61:]} tail" for x in items]
    rows = contamination.benchmark_leaks(spark.createDataFrame(list(enumerate(leaks)), "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(k, k % 5) for k in range(10)}
    assert all(leaks[r["doc_id"]].lower()[r["start"] : r["end"]][:8] in items[r["item_id"]] for r in rows)
    assert contamination.benchmark_leaks(docs, benchmark).count() == 0
    assert contamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_fitted_weights_meet_every_margin(spark):
    rows = [(s, x, t, 10 * (1 + len(s + x) + k)) for k, t in enumerate("pq") for s in ("a", "bb", "ccc") for x in ("d", "ee")]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    share = lambda by, x: spark.createDataFrame(list(x.items()), f"{by} string, share double")
    aims = {"source": {"a": 0.5, "bb": 0.3, "ccc": 0.2}, "lang": {"d": 0.6, "ee": 0.4}, "topic": {"p": 0.1, "q": 0.9}}
    fitted = mixing.fitted_cells(cells, {by: share(by, x) for by, x in aims.items()}).collect()
    for by, aim in aims.items():
        for value, part in aim.items():
            assert sum(r["weight"] for r in fitted if r[by] == value) == pytest.approx(part, rel=2e-3)


def test_raking_reads_the_cells_once_however_many_margins_follow(spark):
    state = spark.range(40).selectExpr("id % 4 as a", "id % 5 as b", "1 / 40D as weight", "1D as most", "'cell' as mark")
    reads = []
    for margins in (["a"], ["a", "b"], ["a", "b", "a", "b"]):
        raked = state
        for by in margins:
            raked = mixing._raked(raked, by, spark.createDataFrame([(k, 0.2) for k in range(5)], f"{by} long, share double"))
        reads.append(raked._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 40"))
    assert reads == [1, 1, 1]


def test_mixture_handles_odd_rows(docs):
    found = by_id(mixing.mixed(docs, mixing.text_form(F.col("text"))))
    assert len(found) == docs.count() and max(r["probability"] for r in found.values()) == pytest.approx(1)
    assert not any(r["kept"] for r in found.values() if r["n_tokens"] == 0)
    assert mixing.mixed(docs.limit(0), F.lit("t")).count() == 0


def test_wavelet_matrix_answers_like_a_list():
    draw = random.Random(5)
    for top, n in ((1, 9), (7, 1000), (70_000, 3000)):
        ids = [draw.randrange(top) for _ in range(n)]
        matrix = WaveletMatrix.build(np.array(ids, dtype="<u4"))
        assert matrix.ids().tolist() == ids and [matrix[k] for k in range(0, n, 7)] == ids[::7]
        token = ids[n // 2]
        assert matrix.places(token) == [k for k, x in enumerate(ids) if x == token]
        assert matrix.count(token, n // 2) == ids[: n // 2].count(token) and matrix.count(top + 1) == 0


def test_token_shards_round_trip(spark, docs, texts, tmp_dir):
    from tokenizers import Tokenizer

    path, vocabulary = f"{tmp_dir}/shards", token_shards.default_tokenizer()
    token_shards.write_shards(docs, path, vocabulary, shard_ids=5_000)
    tokenizer, start, want, ends = Tokenizer.from_file(vocabulary), 0, {}, 0
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want[k] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start, ends = start + len(ids), ends + int((ids == 0).sum())
    assert {r["id"]: tuple(r)[1:] for r in token_shards.read_documents(spark, path).collect()} == want
    assert token_shards.token_counts(spark, path, [0]).agg(F.sum("n")).first()[0] == ends


def worker_memory(spark) -> dict[int, int]:
    """MB that each Python worker holds; there are more tasks than workers."""

    def measure(batches):
        for _ in batches:
            pass
        status = dict(x.split(":", 1) for x in open("/proc/self/status"))
        yield pa.RecordBatch.from_pydict({"pid": [os.getpid()], "mb": [int(status["RssAnon"].split()[0]) // 1024]})

    return {r["pid"]: r["mb"] for r in spark.range(0, 64, 1, 64).mapInArrow(measure, "pid long, mb long").collect()}


def test_workers_return_the_memory_of_tokenized_texts(spark, tmp_dir):
    words = "transform(sequence(1, 40), x -> ' ' || left(sha1(string(id * 40 + x)), 1 + x % 4))"
    rows = spark.range(0, 24_000, 1, 4).selectExpr("id AS doc_id", f"repeat(array_join({words}, ''), 25) AS text")
    before = worker_memory(spark)
    token_shards.write_shards(rows, f"{tmp_dir}/shards", token_shards.default_tokenizer())
    assert token_shards.read_documents(spark, f"{tmp_dir}/shards").filter("ids_crc32 > 0").count() == 24_000
    after = worker_memory(spark)
    assert max(mb - before.get(pid, min(before.values())) for pid, mb in after.items()) < 50


def test_language_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    fitted = language.language_samples(docs.filter("doc_id % 4 <> 0"))
    found = language.identify(docs.filter("doc_id % 4 = 0"), fitted).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97


def test_language_of_odd_texts(docs):
    found = by_id(language.identify(docs, {"xx": prose(1, 300), "yy": "zzz yyy www"}))
    assert found[0]["lang_pred"] == "xx" and all(0 <= r["score"] <= 1 for r in found.values())
    assert {found[k]["lang_pred"] for k in (24, 25, 26, 34)} == {"und"}
    assert {r["lang_pred"] for r in language.identify(docs, {}).collect()} == {"und"}


def test_personal_data_and_sanitised_text(spark):
    # Invented addresses and numbers, made up for the test.
    rows = [
        "write to a@b.co_m@x.yz or 1.2.3.4.5 and 300.1.1.1",
        "😀 4111 1111 1111 1111 and 4111 1111 1111 1112, +12 345-678-901",
        *(f"{prose(k, 9)} director Zelmira reads bo@example.com daily {prose(k + 50, 9)}" for k in range(5)),
        *(prose(k, 40) for k in range(100, 160)),
        "",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = by_id(sanitisation.personal_data(docs).join(docs, "doc_id").withColumn("clean", sanitisation.sanitised(F.col("text"), F.col("spans"))))
    assert [(x["kind"], x["start"], x["end"]) for x in found[0]["spans"]] == [("email", 9, 15), ("email", 15, 22), ("ip", 26, 33)]
    assert found[1]["clean"] == "😀 [card] and 4111 1111 1111 1112, [phone]"
    assert all("Zelmira" not in found[k]["clean"] and "[email]" in found[k]["clean"] for k in range(2, 7))
    assert all(found[k]["spans"] == [] for k in range(7, len(rows)))


def test_licence_phrases_and_templates(spark):
    rows = ["Under THE mit-license: cc by nc cc by nc", "Licensed under the GNU General Public Licence, version 3.", "no licence at all", "", None, f"{prose(1, 500)} you may not use this file, except in compliance with the License; you may obtain a copy of the License at x"]
    found = by_id(licences.licence_notices(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert tuple(found[0])[1:7] == (10, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit")
    assert [found[k]["labels"] for k in range(1, 6)] == ["gpl-3", "", "", "", "apache-2"]
    assert found[4]["n_words"] == 0 and found[2]["first_word"] is None and found[5]["score"] == 1


def test_block_decisions_follow_redirects_and_links(spark):
    link, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    rows = [
        ("http://a.net/x", link.format("http://b.net/y")),
        ("http://b.net/y?q=1", refresh.format("http://www.example.org/es/z")),
        ("http://c.net/p", link.format("/q")),
        ("http://d.net/", link.format("http://example.org/es/1")),
        ("http://d.net/", link.format("http://example.org/ok")),
        ("http://shop.com/fr/1", link.format("http://b.net/y")),
        ("no url", link.format("http://b.net/y")),
        (None, None),
    ]
    found = url_rules.page_verdicts(spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "page_id long, url string, html string"))
    verdicts = {r["page_id"]: (r["rule"], r["verdict"]) for r in found.collect()}
    # One allowed address in a group allows all of it that no rule of its own blocks.
    assert verdicts == {0: (None, "allow"), 1: (None, "allow"), 2: (None, "allow"), 3: (None, "allow"), 4: (None, "allow"), 5: ("com/fr/", "allow"), 6: (None, "allow"), 7: (None, "allow")}
    blocked = url_rules.page_verdicts(spark.createDataFrame([(k, *r) for k, r in enumerate(rows[:2])], "page_id long, url string, html string"))
    assert {r["verdict"] for r in blocked.collect()} == {"block"}


def test_repeated_windows_lose_their_later_lines(docs, texts):
    seen, want = set(), {}
    for k, text in enumerate(texts):
        lines = [(i, x.strip(" \t\r")) for i, x in enumerate((text or "").split("\n")) if re.search(r"[^\x20\x09-\x0D]", x)]
        gone = set()
        for a, b, c in zip(lines, lines[1:], lines[2:]):
            if (key := (a[1], b[1], c[1])) in seen:
                gone.update(range(a[0], c[0] + 1))
            seen.add(key)
        want[k] = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
    found = by_id(line_windows.without_repeated_windows(docs))
    assert {k: r["text"] for k, r in found.items()} == want
    assert any(r["removed_lines"] for r in found.values())


def test_empty_tables(docs, tmp_dir):
    empty = docs.limit(0)
    results = [near_duplicates.near_duplicates(empty), quality.quality_rules(empty, empty), licences.licence_notices(empty), line_windows.without_repeated_windows(empty), sanitisation.personal_data(empty), language.identify(empty, language.language_samples(empty))]
    assert [r.count() for r in results] == [0] * len(results)
    token_shards.write_shards(empty, f"{tmp_dir}/none", token_shards.default_tokenizer())
    assert token_shards.read_documents(docs.sparkSession, f"{tmp_dir}/none").count() == 0


def test_rare_label_does_not_lower_what_is_kept_of_the_others(spark):
    rows = [(k, "word " * (200 + 100 * (k % 3)), "ab"[k % 2], "xy"[k % 3 == 0]) for k in range(120)] + [(999, "two words", None, None)]
    found = mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), F.lit("t")).collect()
    total = sum(r["n_tokens"] for r in found)
    assert sum(r["probability"] * r["n_tokens"] for r in found) >= 0.699 * total
    assert max(r["probability"] for r in found) == pytest.approx(1)


def test_quality_score_rejects_words_that_trusted_texts_lack(spark):
    # Made-up junk: every word has symbols stuck to it and occurs once.
    junk = [" ".join(f"{w}#{k}*{i}" for i, w in enumerate(prose(k, 50).split())) for k in range(20)]
    rows = spark.createDataFrame(list(enumerate([prose(500 + k, 50) for k in range(50)] + junk)), "doc_id long, text string")
    found = by_id(quality.quality_rules(rows, rows.filter("doc_id < 50")))
    assert not any(r["base_failed"] for r in found.values())
    assert [k for k, r in sorted(found.items()) if r["kept"]] == list(range(50))


def test_short_names_reveal_and_common_short_words_do_not(spark):
    # Invented names and addresses, made up for the test.
    rows = [*(f"王伟 wang@example.com {prose(k, 9)}" for k in range(5)), *(f"{prose(k, 9)} of Li, li@example.org" for k in range(5)), *(f"{prose(k, 40)} of a" for k in range(100, 160))]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = by_id(sanitisation.personal_data(docs))
    spans = [[rows[k][x["start"] : x["end"]] for x in found[k]["spans"]] for k in range(len(rows))]
    assert spans == [["wang@example.com", "王伟"]] * 5 + [["li@example.org", "Li"]] * 5 + [[]] * 60


def test_match_positions_of_few_and_very_many_matches(spark):
    texts = ["", "none", "1.2", "a 1.2 ", "1.2 b 😀 3.4", "3.4,3.4", *("1.2 é😀" * n for n in (3, 99, 100, 101, 5_000)), None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", F.expr(matches("text", "r'[0-9]+[.][0-9]+'")).alias("found")).collect()
    for r in rows:
        wanted = None if r["text"] is None else [(m.start(), m.end(), m.group()) for m in re.finditer("[0-9]+[.][0-9]+", r["text"])]
        assert [tuple(x) for x in r["found"] or []] == (wanted or [])


@pytest.mark.parametrize("line", ["Zelmira bo@example.com {}", "{}\nZelmira, bo@example.com", "{} bo@example.com: Zelmira"])
def test_names_beside_punctuation_and_text_edges_reveal(spark, line):
    # Invented name and address, made up for the test.
    rows = [*(line.format(prose(k, 9)) for k in range(5)), *(prose(k, 40) for k in range(100, 160))]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = by_id(sanitisation.personal_data(docs))
    assert all([rows[k][x["start"] : x["end"]] for x in found[k]["spans"]] == ["bo@example.com", "Zelmira"] for k in range(5))
    assert all(found[k]["spans"] == [] for k in range(5, len(rows)))


def test_leak_is_found_beside_a_stretch_with_more_shared_grams_and_too_many_edits(spark):
    item = prose(77, 60)[:230]
    edits = {*range(46, 53), *range(100, 130, 4), *(130 + k for k in (12, 29, 46, 63, 80))}
    leak = "".join("#" if k in edits else c for k, c in enumerate(item))
    docs = spark.createDataFrame([(1, f"{prose(1, 50)} {leak} {prose(2, 50)}")], "doc_id long, text string")
    found = contamination.benchmark_leaks(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["edits"]) for r in found] == [(1, 5, 5)]


def test_links_are_followed_from_their_page(spark):
    wanted = {
        "next.html": "http://a.org/x/next.html",
        "../up": "http://a.org/up",
        "../../../top": "http://a.org/top",
        "./": "http://a.org/x/",
        "?p=2": "http://a.org/x/page",
        "/login?next=http://example.org/es/x": "http://a.org/login",
        "//b.org/y": "http://b.org/y",
        "HTTPS://c.org/../z": "HTTPS://c.org/../z",
        "mailto:someone": None,
    }
    df = spark.createDataFrame([(x,) for x in wanted], "link string")
    assert {r[0]: r[1] for r in df.select("link", url_rules._target(F.col("link"), F.lit("a.org"), F.lit("/x/page"))).collect()} == wanted


def test_a_query_that_names_a_blocked_page_blocks_nothing(spark):
    page = "<link rel=canonical href='{}'>"
    rows = [(1, "http://fine.net/x", page.format("/login?next=http://example.org/es/x")), (2, "http://alias.net/x", page.format("http://example.org/es/x")), (3, "http://fine.net/a/b", page.format("c")), (4, "http://fine.net/a/c", page.format("http://example.org/es/"))]
    found = {r.page_id: r.verdict for r in url_rules.page_verdicts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "allow", 2: "block", 3: "block", 4: "block"}


def test_marks_without_a_letter_have_no_language(spark):
    df = spark.createDataFrame([(1, "\u0301 12 \u0301"), (2, None), (3, "le")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(df, {"xx": prose(1, 300)}).collect()} == {1: "und", 2: "und", 3: "xx"}


def test_special_tokens_are_encoded_as_the_library_does():
    from tokenizers import Tokenizer

    path = token_shards.default_tokenizer()
    texts = ["<|endoftext|>", "a <|endoftext|> b<|endoftext|>c  <|endoftext|>", "<|endoftext|> plain words"]
    plain = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in token_shards.PieceTokenizer(path).encode(texts)] == plain


def test_pieces_are_encoded_as_the_library_does():
    from tokenizers import Tokenizer

    path, draw = token_shards.default_tokenizer(), random.Random(7)
    # Made up for the test: everything at which a text may or may not be cut.
    parts = [*" \n  \n\t\0\xa0", *"aSéß×你1٣.,_'", "'s", "'re", "Then", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=12)) for _ in range(20_000)]
    plain = [np.array(x.ids, dtype="<u4").tobytes() for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert token_shards.PieceTokenizer(path).encode(texts) == plain


def test_known_words_are_recognised_across_line_breaks():
    tokenizer = token_shards.PieceTokenizer(token_shards.default_tokenizer())
    tokenizer.encode(["one two\nthree", "four"])
    known = len(tokenizer.known)
    tokenizer.encode(["four\none two\nthree"])
    assert len(tokenizer.known) == known


@pytest.mark.parametrize("most_sent", [10, 1_000_000])
def test_all_documents_marked_as_good_are_trusted(spark, most_sent):
    rows = spark.range(36_000).selectExpr("id AS doc_id", "'text' AS text")
    labels = spark.range(36_000).selectExpr("id AS doc_id", "int(id % 3 = 0) AS quality")
    trusted = jobs.trusted_documents(rows, labels, most_sent)
    assert (trusted.count(), trusted.filter("doc_id % 3 != 0").count()) == (12_000, 0)


def test_pieces_of_the_latest_texts_stay_known_when_the_memory_is_full(monkeypatch):
    monkeypatch.setattr(token_shards, "REMEMBERED", 3)
    tokenizer, texts = token_shards.PieceTokenizer(token_shards.default_tokenizer()), ["one two three", "four two five"]
    first = tokenizer.encode(texts)
    monkeypatch.setattr(tokenizer, "_learn", lambda pieces: pytest.fail(f"tokenized again: {pieces}"))
    assert tokenizer.encode(texts) == first


def test_picked_trusted_texts_are_judged_like_separate_ones_and_counted_once(docs, monkeypatch):
    counted, count = [], quality._chances
    monkeypatch.setattr(quality, "_chances", lambda *a, **k: counted.append(1) or count(*a, **k))
    apart = by_id(quality.quality_rules(docs, docs.filter("doc_id < 12")))
    counted.clear()
    assert by_id(quality.quality_rules(docs, docs, picked=F.col("doc_id") < 12)) == apart
    assert len(counted) == 1
