"""Text operators on small rows built here, against brute force, round trips or held-out examples.

Texts, credentials and pages are made up for the tests.
"""

import gzip
import random
import re
import time
from collections import Counter


from starmart.llm import compression_quality, decontamination, html_text, language_id, near_duplicates, quality_outliers
from starmart.llm import secret_scan, source_mixing, url_filter, warc
from starmart.operators.components import connected_components
from pyspark.sql import functions as F

SHAPE = "doc_id long, text string, lang string, source string, component_id string"
LOW = {i: i + 32 for i in range(65, 91)}
ODD = [(900, None, None, None), (901, "", "en", "s"), (902, " \n\t", None, "s"), (903, "one", "en", None), (904, "é" * 70_000, "fr", "s")]


def words(rng, n, letters="abcdefghij"):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n)]


def frame(spark, rows):
    """Documents with an extra column whose name clashes with a result column."""
    return spark.createDataFrame([(*r, "x") for r in rows], SHAPE)


def by_id(df):
    return {r[0]: r for r in df.collect()}


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOW))
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(words(rng, 60)), "en", "s") for i in range(20)]
    base = words(rng, 150)
    for i in range(20, 80):
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
        rows.append((i, " ".join(copy).upper() if i % 7 == 0 else " ".join(copy), "en", "s"))
    rows += ODD + [(905, "One", None, None), (905, "One", None, None)]
    sets, group = {r[0]: shingles(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    got = near_duplicates.near_duplicate_groups(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[r[0]]), group[r[0]], group[r[0]] == r[0])


def test_one_weak_link_joins_two_groups_of_copies(spark):
    rng = random.Random(8)
    base = [f"w8.{k}" for k in range(400)]
    far = base[:345] + [f"v{k}" for k in range(55)]
    edited = lambda text, k: text[:k] + ["changed" + str(rng.random())] + text[k + 1 :]
    rows = [(50, " ".join(base), "en", "s"), (150, " ".join(far), "en", "s")]
    for first, text, at in ((0, base, 20), (100, far, 200)):
        centre = edited(edited(text, at), at + 8)
        rows += [(first + i, " ".join(edited(centre, 260 + 2 * i) if i else centre), "en", "s") for i in range(40)]
    sets = {r[0]: shingles(r[1]) for r in rows}
    links = [(a, b) for a in sets for b in sets if a < 100 <= b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert links == [(50, 150)]
    assert {r["component_id"] for r in near_duplicates.near_duplicate_groups(frame(spark, rows)).collect()} == {0}


def test_near_duplicates_without_rows_or_ids(spark):
    assert near_duplicates.near_duplicate_groups(frame(spark, [])).count() == 0
    got = near_duplicates.near_duplicate_groups(frame(spark, [(None, "a b c", None, None), (3, "a b c", None, None)])).collect()
    assert sorted((r["component_id"], r["kept"]) for r in got) == [(3, False), (3, True)]


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    extra = spark.createDataFrame([(100, 101), (101, 100), (7, 7), (None, 5)], "a long, b long")
    got = by_id(connected_components(chain.union(extra)))
    assert {n: r[1] for n, r in got.items()} == {**{n: 0 for n in range(61)}, 100: 100, 101: 100}


def test_compression_scores_held_out_text(spark):
    rng = random.Random(1)
    good = lambda: " ".join(words(rng, 80, "aeilnorst"))
    bad = lambda: " ".join(w.upper() + "!!" for w in words(rng, 80, "aeilnorst"))
    rows = [(i, good() if i % 2 else bad(), None, None) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5000, 0)], "doc_id long, good int")
    model = compression_quality.fit_compression_model(frame(spark, rows), labels, "good")
    scored = by_id(frame(spark, rows[300:] + ODD).select("doc_id", compression_quality.quality_score(F.col("text"), model).alias("s")))
    assert sum((scored[i]["s"] > 0.5) == bool(i % 2) for i in range(300, 400)) >= 97
    assert scored[900]["s"] == scored[901]["s"] and all(0 <= r["s"] <= 1 for r in scored.values())
    few = labels.filter("doc_id < 15 or (doc_id < 30 and good = 1)")
    for docs, known, expected in ((rows, labels.limit(0), 0.5), ([], labels, 0.5), (rows, few, 15 / 23)):
        constant = compression_quality.fit_compression_model(frame(spark, docs), known, "good")
        scores = frame(spark, rows[:3] + ODD).select(compression_quality.quality_score(F.col("text"), constant).alias("s")).collect()
        assert {r["s"] for r in scores} == {expected}


def test_secret_positions_and_copied_values(spark):
    token = "ghp_" + "a1B2" * 9
    rows = [
        (1, 'é😀 Password= "x1234567890" token: secret: abcdefghij AKIAABCDEFGHIJKL2', "en", "s1"),
        (2, "deadbeef" * 4 + " api_key=short " + token, "en", "s2"),
        *[(10 + i, f"example {'ghp_' + 'Z9y8' * 9} token=copied-value-1", "en", f"o{i}") for i in range(5)],
        *ODD,
    ]
    got = by_id(secret_scan.scan_secrets(frame(spark, rows)))
    assert len(got) == len(rows)
    assert (got[1]["n_assign"], got[1]["n_access"], got[1]["n_hex"]) == (1, 1, 0)
    for doc, text in ((1, rows[0][1]), (2, rows[1][1])):
        for span in got[doc]["found"]:
            assert text[span["start"] : span["end"]].strip() == text[span["start"] : span["end"]] != ""
    assert got[2]["spans"] == f"hex:0:32,token:47:{47 + len(token)}"
    assert all(got[10 + i]["n_copied"] == 1 and "token:" not in got[10 + i]["spans"] for i in range(5))
    assert all(got[r[0]]["spans"] == "" for r in ODD)
    found = secret_scan.scan_secrets(frame(spark, rows))
    clean = by_id(frame(spark, rows).join(found, "doc_id").select("doc_id", secret_scan.redact(F.col("text"), F.col("found")).alias("t")))
    assert clean[1]["t"] == 'é😀 Password= "[secret]" token: secret: abcdefghij [secret]' and clean[904]["t"] == ODD[4][1]
    assert clean[10]["t"].endswith("token=[example]")


def test_private_keys_and_copies_of_one_owner(spark):
    """Keys and tokens are made up for the test."""
    rng = random.Random(9)
    body = lambda: "\n".join("".join(rng.choice("ABCDwxyz0189+/") for _ in range(64)) for _ in range(30))
    key = lambda b: f"-----BEGIN RSA PRIVATE KEY-----\n{b}\n-----END RSA PRIVATE KEY-----"
    live, shared, token, example = ["Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n" * (k == 3) + body() for k in range(12)], body(), "ghp_" + "k7Lm" * 9, "ghp_" + "e8Xa" * 9
    rows = [(i, f"own {key(b)} end", "en", f"o{i}") for i, b in enumerate(live)]
    rows += [(20 + i, f"same {key(shared)} end", "en", f"o{i}") for i in range(4)] + [(30, f"cut -----BEGIN PRIVATE KEY-----\n{live[0][:129]}", "en", "o1")]
    rows += [(40 + i, f"token {token}", "en", "one") for i in range(10)] + [(60 + i, f"text {i} {token}", "en", "one") for i in range(10)]
    rows += [(80 + i, f"example {example}", "en", f"o{i}") for i in range(3)]
    found = secret_scan.scan_secrets(frame(spark, rows))
    got = by_id(found)
    clean = by_id(frame(spark, rows).join(found, "doc_id").select("doc_id", secret_scan.redact(F.col("text"), F.col("found")).alias("t")))
    assert all("private_key:4:" in got[i]["spans"] and clean[i]["t"].endswith("KEY-----\n[secret]-----END RSA PRIVATE KEY----- end") for i in range(12))
    assert all(got[20 + i]["spans"] == "" and "KEY-----\n[example]-----END" in clean[20 + i]["t"] for i in range(4))
    assert clean[30]["t"] == "cut -----BEGIN PRIVATE KEY-----\n[secret]"
    assert all(got[i]["spans"].startswith("token:") and clean[i]["t"].endswith(" [secret]") for i in (*range(40, 50), *range(60, 70)))
    assert all(got[80 + i]["spans"] == "" and clean[80 + i]["t"] == "example [example]" for i in range(3))


def test_benchmark_hits_equal_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    items = [(str(i), " ".join(words(rng, n))) for i, n in enumerate((30, 12, 10, 4))] + [("4", None), ("5", "--"), (None, "zz yy xx")]
    rows = [(i, " ".join(words(rng, 40)), None, None) for i in range(10)]
    rows += [(20, "É, " + items[0][1].upper().replace(" ", " -- ") + " tail", None, None), (21, f"{items[3][1]} à {items[1][1]}", None, None)]
    rows += [(22, " ".join(items[0][1].split()[5:15]), None, None), (23, "a zz yy xx", None, None), *ODD]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOW))
    windows = [(i, w[k : k + 10]) for i, t in items for w in [split(t)] for k in range(max(1, len(w) - 9) if w else 0)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for part in (decontamination.PART_BYTES, 40):
        monkeypatch.setattr(decontamination, "PART_BYTES", part)
        got = by_id(decontamination.benchmark_hits(frame(spark, rows), benchmark))
        for doc, text, *_ in rows:
            w, hit, held = split(text), set(), set()
            for item, window in windows:
                for k in range(len(w) - len(window) + 1):
                    if w[k : k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        held.add(item)
            r = got[doc]
            assert (r["n_words"], r["n_hit"], r["items"]) == (len(w), len(hit), sorted(held - {None}))
            assert sum(len(split(text[a:b])) for a, b in r["spans"]) == len(hit)
    assert decontamination.benchmark_hits(frame(spark, rows), benchmark.limit(0)).filter("contaminated").count() == 0


def test_url_rules_and_learned_verdicts(spark):
    rules = (url_filter.Rule("net", "/", True), url_filter.Rule("a.net", "/en/", False), url_filter.Rule("org", "/", False))
    rules += (url_filter.Rule("shop.com", "/win/", True), url_filter.Rule("shop.com", "/text/", False))
    urls = ["HTTP://X.A.Net/en/1?q#f", "http://x.a.net/EN/1", "http://ba.net/en/", "http://org/", "http://xorg/", "http://a.net", None, "a.net/", ""]
    urls += [f"http://cheap-pills-{i}.shop.com/win/{i}{i}?a=1&b=2" for i in range(60)] + [f"http://news.shop.com/text/{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(500, "http://cheap-pills-77.shop.com/new/77?a=1&b=2", "x")], "page_id long, url string, host string")
    got = by_id(url_filter.judge_urls(pages, rules))
    assert [got[i]["rule"] for i in range(9)] == ["a.net/en/", "net/", "net/", "org/", None, None, None, None, None]
    assert (got[0]["host"], got[0]["path"], got[0]["verdict"]) == ("x.a.net", "/en/1", "allow") and got[1]["path"] == "/EN/1"
    assert all(got[i]["host"] == got[i]["path"] == "" for i in (6, 7, 8)) and got[500]["verdict"] == "block"
    assert {r["verdict"] for r in url_filter.judge_urls(pages.limit(0), rules).collect()} == set()
    assert {r["verdict"] for r in url_filter.judge_urls(pages.filter("page_id in (4, 6)"), rules).collect()} == {"allow"}


def test_archives_come_back_whole(spark, scratch):
    long = "<p>é😀 WARC/1.1\r\n\r\n</p>" * 9000
    pages = [(1, "http://a/1 2", long, "x"), (2, None, long, "x"), (3, "u", "short", "x"), (4, "u", "short", "x"), (5, "u", None, "x"), (0, "u", "x" * 100, "x"), (9, "u", "x" * 100, "x")]
    path = f"{scratch}/archive"
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string, digest string"), path)
    got = by_id(warc.archived_pages(spark, path))
    assert {i: (r["record_type"], r["refers_to"], r["payload_bytes"]) for i, r in got.items()} == {
        1: ("response", None, len(long.encode())), 2: ("revisit", 1, len(long.encode())), 3: ("response", None, 5), 4: ("response", None, 5),
        5: ("response", None, 0), 0: ("response", None, 100), 9: ("revisit", 0, 100),
    }
    records = warc.read_archive(spark, path)
    assert records.filter("type = 'continuation'").count() > 5
    payload = {r["id"]: r["payload"] for r in warc.reassemble(records).collect()}
    assert bytes(payload["<urn:page:1>"]).decode() == long
    lost = warc.reassemble(records.filter("segment is null or segment <> 3")).filter("id = '<urn:page:1>'").first()
    assert lost["payload"] is None


def test_archive_parsing_and_chunks():
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [b for _, b in warc.parse_records(gzip.compress(record) + gzip.compress(record))] == [b"abc", b"abc"]
    assert warc.dechunk(b"3;x=y\r\nabc\r\nA\r\n0123456789\r\n0\r\n\r\n") == b"abc0123456789"
    assert warc.dechunk(b"5\r\nabc\r\n0\r\n\r\n") is None and warc.dechunk(b"") is None


def test_languages_of_held_out_text(spark):
    rng = random.Random(3)
    alphabets = {"aa": "abcdeé", "bb": "defghi", "cc": "жзийкл"}
    rows = [(i, " ".join(words(rng, 30, alphabets[lang])), lang, None) for i in range(300) for lang in [("aa", "bb", "cc")[i % 3]]]
    model = language_id.fit_language_model(frame(spark, rows[:200] + ODD[:2]))
    got = by_id(frame(spark, rows[200:] + ODD + [(906, "123 !", "aa", None), (907, "ЖИ", None, None)]).select("doc_id", language_id.predict_language(F.col("text"), model).alias("p")))
    assert sum(got[r[0]]["p"]["lang_pred"] == r[2] for r in rows[200:]) >= 98
    assert all(got[i]["p"]["lang_pred"] == "und" for i in (900, 901, 902, 906)) and got[907]["p"]["lang_pred"] == "cc"
    assert all(0 <= r["p"]["score"] <= 1 for r in got.values())
    untrained = language_id.fit_language_model(frame(spark, []))
    assert frame(spark, rows[:1]).select(language_id.predict_language(F.col("text"), untrained)["lang_pred"]).first()[0] == "und"


def test_mixing_reaches_weights_and_drops_nothing(spark):
    rows = [(i, "w " * (5 + i % 3), None, "big" if i % 8 else "small") for i in range(4000)] + [(9000, None, None, None), (9001, "", None, "empty")]
    mixed = source_mixing.mix_sources(frame(spark, rows), keep=("text",))
    got = mixed.collect()
    assert {r["doc_id"] for r in got} == {r[0] for r in rows} and all(0 <= r["place"] <= 1 for r in got)
    totals = Counter()
    for r in got:
        totals[r["source"]] += r["n_tokens"]
    sources = [("big", sum(5 + i % 3 for i in range(4000) if i % 8), 3500), ("small", sum(5 + i % 3 for i in range(4000) if not i % 8), 500)]
    weights = {w.source: w for w in source_mixing.temperature_weights(sources)}
    share = totals["small"] / (totals["small"] + totals["big"])
    assert abs(share - weights["small"].weight) < 0.01 and max(w.passes for w in weights.values()) <= 3.001
    assert max(Counter((r["doc_id"], r["pass"]) for r in got).values()) == 1
    assert source_mixing.mix_sources(frame(spark, [])).count() == 0


def test_main_text_of_pages(spark):
    article = "<article><h1>A &amp; B</h1><p>First <b>bo</b>ld\n text<br>more<div class='ad'>buy</div><p>&lt;end&gt;</article>"
    page = f'<html><head><title>t</title><script>x="</p>"</script></head><body><nav>menu</nav>{article}<footer>foot</footer>'
    assert html_text.main_text(page) == "A & B First bold text more <end>"
    plain = "<div class=menu><a href=x>Home</a></div><div><h1>Title</h1><p>" + "running text " * 20 + "</div><form>mail</form><p>(c)</p>"
    assert html_text.main_text(plain) == "Title " + " ".join(["running text"] * 20)
    opening = "A short opening paragraph before the advert."
    assert html_text.main_text(f"<p>{opening}</p><div class=ad>buy</div><p>{'long text ' * 200}</p>").startswith(f"{opening} long text")
    assert html_text.main_text("<article><p title=it's>I don't</p><p alt='a>b' hidden>know</p><p>yet</p></article>") == "I don't know yet"
    assert html_text.main_text("<p>text</p>" + "<a " * 200_000) == "text"
    pages = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", ""), (4, "<p>" * 50_000 + "x", "")], "page_id long, html string, text string")
    got = by_id(html_text.extract_pages(pages))
    assert got[1]["text"].startswith("A & B") and got[2]["text"] == got[3]["text"] == "" and got[4]["text"] == "x"


def test_quality_statistics_and_outliers(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(words(rng, 80)) + ".", "en", "s") for i in range(200)]
    run = " ".join(words(rng, 8))
    rows += [(300, " ".join(w.upper() + "!#" for w in words(rng, 80)), "en", "s"), (301, f"{run} é {run}\n{run}\n{run}\n \n \n", "en", "s"), *ODD]
    got = by_id(quality_outliers.quality_rules(frame(spark, rows)))
    assert all(got[i]["kept"] for i in range(200)) and not got[300]["kept"] and not got[300]["base_failed"]
    assert (got[301]["n_words"], got[301]["n_dup_lines"], got[301]["n_repeat_words"]) == (33, 1, 32) and got[301]["base_failed"]
    assert got[904]["word_chars"] == 70_000 and all(got[r[0]]["base_failed"] for r in ODD)
    assert quality_outliers.quality_rules(frame(spark, [])).count() == 0


def test_quality_outliers_of_small_groups(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(words(rng, 80)) + ".", "en" if i % 9 else "fr", f"s{i % 10}") for i in range(100)]
    rows += [(300, " ".join(w.upper() + "!#" for w in words(rng, 80)), "en", "s1"), (301, rows[0][1].replace(" ", "#$% "), "fr", None)]
    got = by_id(quality_outliers.quality_rules(frame(spark, rows)))
    assert all(r["distance"] is not None for r in got.values())
    assert {i for i, r in got.items() if not r["kept"]} == {300, 301}


def test_quality_outliers_with_some_symbols_or_repeats(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(words(rng, 80)) + ".", "en", "s") for i in range(200)]
    run = " ".join(words(rng, 12))
    rows.append((300, " ".join(w + "#" * (k % 2) for k, w in enumerate(words(rng, 80))), "en", "s"))
    rows.append((301, f"{run} {' '.join(words(rng, 62))} {run}", "en", "s"))
    got = by_id(quality_outliers.quality_rules(frame(spark, rows)))
    assert 0.1 < got[300]["n_symbols"] / got[300]["word_chars"] < 0.2 and got[301]["n_repeat_words"] == 24
    assert not any(got[i]["base_failed"] or got[i]["kept"] for i in (300, 301))
    assert sum(got[i]["kept"] for i in range(200)) >= 198


def test_benchmarks_in_many_parts_find_the_same(spark, monkeypatch):
    rng = random.Random(6)
    items = [(f"i{k}", " ".join(words(rng, 25, "abcdefghijklmnop"))) for k in range(6)] + [("i0", "two words"), (None, "lone words here")]
    rows = [(k, " ".join([*words(rng, 8), t, *words(rng, 8), items[(k * 5) % 6][1]]), "en", "s") for k, (_, t) in enumerate(items)]
    rows += [rows[0], rows[0], (None, rows[2][1], None, None), *ODD]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    find = lambda: sorted(map(repr, decontamination.benchmark_hits(frame(spark, rows), benchmark).collect()))
    whole = find()
    monkeypatch.setattr(decontamination, "PART_BYTES", 60)
    assert len(decontamination._parts(benchmark, "item_id", "text")) > 2
    assert find() == whole and len(whole) == len(rows)


def test_adverts_within_lines_and_broken_markup():
    page = '<article><p>One <span class="ad">Buy <b>now</b></span>two <a class="share" href="#">Share this</a> <span class="term">three</span>.</p></article>'
    assert html_text.main_text(page) == "One two three."
    begun = time.process_time()
    for broken in ("<!", "</ ", "<?", "<script ", "<a href='", '<span class="ad">'):  # deliberately broken for the test
        assert html_text.main_text(f"<main><p>kept text</p>{broken * (2_000_000 // len(broken))}").startswith("kept text")
    assert time.process_time() - begun < 60


def test_base_spans_equal_plain_search_and_many_matches_take_seconds(spark):
    """Credentials are made up for the test."""
    rng = random.Random(12)
    parts = ["password=", "Token: ", "api_key = '", "secret\":", "AKIA" + "Q7" * 8, "AKIA0", "0f" * 16, "é😀", " ", "\n", "abcdefgh1", "x", "=", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(150)] + [f"é password=hunter{10000 + k % 7}x " * 1 for k in range(3)]
    texts.append("é" + "".join(f"token=abcd{k:06d} " for k in range(100_000)))
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

    def plain(text):
        found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text) if len(m[2]) >= 8]
        found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
        return ",".join(s for _, _, s in sorted(found))

    docs = frame(spark, [(k, t, "en", f"s{k}") for k, t in enumerate(texts)])
    begun = time.monotonic()
    found = secret_scan.scan_secrets(docs)
    got = by_id(found)
    assert all(got[k]["base_spans"] == plain(t) for k, t in enumerate(texts))
    (clean,) = docs.join(found, "doc_id").filter(F.col("doc_id") == len(texts) - 1).select(secret_scan.redact(F.col("text"), F.col("found"))).first()
    assert clean == "é" + "token=[secret] " * 100_000
    assert time.monotonic() - begun < 240
