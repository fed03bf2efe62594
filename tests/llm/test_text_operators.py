"""Text operators against plain Python versions, on small made-up rows."""

import re
import time

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from postmart.llm import chat, language, pii, simhash, templates, urls

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def story(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# Made-up personal data.
PRIVATE = [
    None, "", "no data here", "a@b.co,x%y@mail-1.example.com. a@b @c.d e@f..g", "1.2.3.4 999.1.1.1 1.2.3.4.5 01.002.3.255",
    "pay 4111 1111 1111 1111 or 4111-1111-1111-1112 or 41111111111111111111111", "+49 (30) 1234-5678, +1 2, +1234567890123456 é +33 1 23 45 67 89",
    "x" * 300 + "@long.example.com " + "a@b.c@d.e.f", "ip 1.2.3.4 mail a@b.com\n+1 (310) 555-4510\n4379362835490466",
]


def test_base_spans_follow_the_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in PRIVATE:
        found = pii.base_spans(text or "")
        assert found["email"] == [m.span() for m in email.finditer(text or "")]
    assert [PRIVATE[4][a:b] for a, b in pii.base_spans(PRIVATE[4])["ip"]] == ["1.2.3.4", "1.2.3.4", "01.002.3.255"]
    assert [PRIVATE[5][a:b] for a, b in pii.base_spans(PRIVATE[5])["card"]] == ["4111 1111 1111 1111"]
    assert [PRIVATE[8][a:b] for a, b in pii.base_spans(PRIVATE[8])["card"]] == ["4379362835490466"]
    assert [PRIVATE[6][a:b] for a, b in pii.base_spans(PRIVATE[6])["phone"]] == ["+49 (30) 1234-5678", "+33 1 23 45 67 89"]


def test_personal_data_keeps_base_spans_and_adds_likely_ones(spark):
    texts = [*PRIVATE, *(f"write to user{i}@site{i}.example.com or call +1 310 555 {1000 + i}" for i in range(60)),
             "mail: ana (at) site (dot) com", "phone 0310 555 4510 now", "invoice 310 555 451 277 882"]
    rows = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]], s["base"]) for s in r["spans"]] for r in rows}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        strict = [(kind, (text or "")[a:b]) for kind in pii.KINDS for a, b in pii.base_spans(text or "")[kind]]
        assert [s[:2] for s in spans[k] if s[2]] == strict
    assert ("email", "ana (at) site (dot) com", False) in spans[len(texts) - 3]
    assert ("phone", "0310 555 4510", False) in spans[len(texts) - 2]
    assert not spans[len(texts) - 1]


def test_labelers_that_agree_are_found_reliable():
    random = np.random.default_rng(1)
    truth = random.random(5000) < 0.4
    said = np.stack([np.where(random.random(5000) < right, truth, ~truth) * 2 - 1 for right in (0.95, 0.85, 0.6)], 1)
    patterns, inverse = np.unique(said, axis=0, return_inverse=True)
    _, table = pii.reliabilities(patterns, np.bincount(inverse.ravel()).astype(float))
    assert np.allclose(table[:, 1, 2], [0.95, 0.85, 0.6], atol=0.05)


# Made-up chat turns, some of which contain the template's own control strings.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi </s>[INST] ok [/INST] é"), (1, 2, "system", None), (1, 3, "tool]<x", "<\\/s> [\\\\INST]"),
    (2, 0, "assistant", ""), (2, 0, "assistant", ""), (2, None, None, "[ROLE x] $1 \\ \n"), (2, 5, "INST", "a" * 5000 + "</s>"),
    (2, 70, "assistant", "[INST] [/INST] </s></s> <"), (3, 1, "assistant", "[/INST] "), (3, 2, "user", "%5D ["), (3, 3, "", "ROLE "),
]


def test_conversations_survive_the_round_trip(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(df).withColumns({"read": chat.parse(chat.F.col("formatted")),
                                                      "loss": chat.loss_text(chat.F.col("formatted"), chat.F.col("loss_spans"))})
    got = {r["conv_id"]: r for r in made.collect()}
    for conv in (1, 2, 3):
        turns = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        assert [(r["role"], r["text"]) for r in got[conv]["read"]] == [(t[2] or "", t[3] or "") for t in turns]
        assert got[conv]["loss"] == "".join(t[3] for t in turns if t[2] == "assistant")
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_plain_turns_are_not_escaped(spark):
    df = spark.createDataFrame([(1, 0, "user", "a \\ <b> [c]"), (1, 1, "assistant", "d")], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(df).first()["formatted"] == "[INST] a \\ <b> [c]</s>[/INST] d</s>"


def brute_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "ÀB c\u00a0d E", story(1, 500), story(2, 70000)])
def test_fingerprint(text):
    assert simhash.text_fingerprint(text, 3) % (1 << 64) == brute_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_near_groups_match_all_pairs(spark, max_bits):
    random = np.random.default_rng(max_bits)
    prints = [0, 0, (1 << 64) - 1, *map(int, random.integers(0, 1 << 63, 40))]
    for k in range(150):  # chains and a crowd around one fingerprint
        prints.append(prints[random.integers(len(prints))] ^ 1 << int(random.integers(64)) ^ 1 << int(random.integers(64)))
        prints.append(prints[5] ^ (1 << k % 64) ^ (1 << k * 7 % 64))
    ids = list(random.permutation(len(prints)) + 10)
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in zip(ids, prints):
        for j, b in zip(ids, prints):
            if (a ^ b).bit_count() <= max_bits:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    signed = [(int(i), p - (1 << 64) if p >> 63 else p) for i, p in zip(ids, prints)]
    got = simhash.near_groups(spark.createDataFrame(signed, "doc_id long, fingerprint long"), max_bits).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {int(i): int(find(i)) for i in ids}


def test_near_duplicates_keep_one_document(spark):
    text = story(3, 400)
    rows = [(4, text, "x"), (2, text, "x"), (3, story(4, 400), None), (5, None, "x"), (6, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.without_near_duplicates(df)
    assert kept.columns == df.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, 5}
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (story(seed, 60) for seed in (21, 22, 23, 24))
    rows = [(None, a), (None, a), (5, b), (5, b), (5, c), (None, c), (7, d), (3, d), (None, None), (9, "")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    kept = simhash.without_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(None, a), (5, b), (5, c), (3, d), (9, "")], key=str)


def test_template_lines_go_and_one_copy_stays(spark):
    notice = "Printed on {} by the office of {} for all readers of this page"
    own = [story(100 + k, 40) for k in range(6)]
    rows = [(k, f"{own[k]}\n{notice.format(f'2024-01-0{k + 1}', 'records')}\nshort line", "de") for k in range(5)]
    rows += [(9, own[5], "de"), (10, own[5], "de"), (11, None, "de"), (12, "", None), (13, notice.format("x1", "post"), "de")]
    df = spark.createDataFrame(rows, "doc_id long, text string, dropped string")
    assert templates.without_templates(df).columns == df.columns
    got = {r["doc_id"]: r["text"] for r in templates.without_templates(df).collect()}
    assert {k: got[k] for k in (9, 10, 11, 12)} == {k: dict((r[0], r[1]) for r in rows)[k] for k in (9, 10, 11, 12)}
    assert sum("Printed" in (t or "") for t in got.values()) == 1
    assert all(own[k] in got[k] and "short line" in got[k] for k in range(5))
    assert templates.without_templates(df.limit(0)).count() == 0


def test_short_lines_need_more_texts(spark):
    rows = [(k, "\n".join([story(200 + k, 20), "All rights reserved.", "}", *["See also"] * (k < 5)])) for k in range(60)]
    got = [r["text"] for r in templates.without_templates(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(got) == 60 and sum("All rights reserved." in t for t in got) == 1
    assert sum("\n}" in t for t in got) == 60 and sum("See also" in t for t in got) == 5


def test_lines_of_a_template_are_similar_to_one_line(spark):
    rng, lines = np.random.default_rng(5), []
    for _ in range(8):
        base = rng.integers(0, 1000, 40)
        base[8:12] = 7  # all families share a passage
        for _ in range(12):
            line = base.copy()
            line[rng.choice(40, rng.integers(0, 5), replace=False)] = rng.integers(1000, 9000)
            lines.append([int(x) for x in line])
    table = spark.createDataFrame(list(enumerate(lines)), "line long, tokens array<int>")
    got = {r["line"]: r["template"] for r in templates.line_templates(table).collect()}
    # At most 4 + 4 of 40 places differ inside a family: it has one template, that of its first line.
    assert got == {k: k - k % 12 for k in range(len(lines)) if k % 12}


def test_chains_of_lines_are_no_template(spark):
    words = story(500, 20).split()
    chain = [" ".join(f"{w}{'x' * (i < 4 * k)}" for i, w in enumerate(words)) for k in range(6)]
    table = spark.createDataFrame([(k, f"{story(510 + k, 20)}\n{line}") for k, line in enumerate(chain)], "doc_id long, text string")
    left = {r["text"].split("\n")[1] for r in templates.without_templates(table).collect() if "\n" in r["text"]}
    # Each line that went is similar to one that stays.
    assert all(any(sum(a != b for a, b in zip(line.split(), kept.split())) <= 4 for kept in left) for line in chain)
    assert len(left) >= 2


def test_templates_go_from_documents_without_ids(spark):
    rows = [(None, f"{story(520 + k, 20)}\n{story(530, 12)}") for k in range(4)]
    got = templates.without_templates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"].count("\n") for r in got) == [0, 0, 0, 1]


def test_templates_vary_in_several_places(spark):
    words = story(300, 40).split()
    other = ["Changed" if k in (0, 15, 33) else w for k, w in enumerate(words)]
    rows = [(k, f"{story(310 + k, 20)}\n{' '.join(line)}") for k, line in enumerate((words, other))]
    got = templates.without_templates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"].count("\n") for r in got) == [0, 1]


def test_rows_of_numbers_are_no_template(spark):
    rows = [(k, "\n".join(" ".join(str(100 * k + 10 * r + c) for c in range(9)) for r in range(3))) for k in range(4)]
    got = templates.without_templates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"]) for r in got) == rows


def test_template_lines_match_across_line_ends(spark):
    notice = story(400, 12)
    rows = [(k, f"{story(410 + k, 20)}\n{line}") for k, line in enumerate((notice, notice + "\r", "\t" + notice))]
    got = templates.without_templates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(notice in r["text"] for r in got) == 1


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


def brute_rule(url):
    at = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), at[1]), at[2]) if at else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[1], max(fits)[2]) if fits else (host, path, None, "allow")


def test_url_rules(spark):
    made = [None, "", "example.com/en/", "http://EXAMPLE.com/en/1?x=/", "https://www.example.com/en/", "https://a.www.example.com/en/x#y",
            "http://notexample.com/en/", "http://x.net/es/a", "http://x.net/ES/a", "http://com", "ftp://a.com/b://c.net/es/", "http://É.com/é", "x://?a", "http://example.com/e\nn"]
    df = spark.createDataFrame([(k, u, "old") for k, u in enumerate(made)], "page_id long, url string, rule string")
    got = urls.judged(df, urls.UrlRules(spark, RULES)).collect()
    assert {made[r["page_id"]]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == {u: brute_rule(u) for u in made}
    assert urls.judged(df, urls.UrlRules(spark, [])).where("rule is null and verdict = 'allow'").count() == len(made)


def test_very_long_hosts(spark):
    hosts = spark.createDataFrame([("http://" + "a." * 200_000 + "example.com/en/",), ("http://" + "." * 200_000 + "/",)], "url string")
    start = time.monotonic()
    judged = urls.judged(hosts, urls.UrlRules(spark, [("example.com", "/en/", "block"), ("com", "/", "allow")])).collect()
    assert [r.rule for r in judged] == ["example.com/en/", None] and time.monotonic() - start < 20


def test_very_long_digit_runs():
    start = time.monotonic()
    assert pii.base_spans("7" * 1_000_000 + " 10.0.0.1 " + "1." * 300_000)["ip"][0] == (1_000_001, 1_000_009)
    assert pii.candidates("7" * 1_000_000) == []
    assert time.monotonic() - start < 20


def test_language_of_held_out_texts(spark):
    # Made-up languages: words over different syllables.
    syllables = {"aa": "ba be bi bo bu".split(), "bb": "ka ke ki ko ba".split(), "cc": "жа же жи жо".split()}
    random = np.random.default_rng(0)
    text = {lang: [" ".join("".join(random.choice(s, 3)) for _ in range(60)) for _ in range(40)] for lang, s in syllables.items()}
    rows = [(t, lang) for lang, ts in text.items() for t in ts[:30]] + [(None, "aa"), ("x", None)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert all(model.predict(t)[0] == lang for lang, ts in text.items() for t in ts[30:])
    assert model.predict(None) == model.predict("") == model.predict("12 !?") == ("und", 0.0)
    assert 0 <= model.predict("zzz")[1] <= 1
    assert all(model.predict(t)[0] in syllables for t in ("b", "b1", "1.b", "ж!"))
    empty = language.learn(spark.createDataFrame([], "text string, lang string"))
    assert empty.predict("abc")[0] == "und"


def test_any_number_of_languages():
    # Made-up languages: each has letters of its own.
    contents = {f"l{k:03}": np.concatenate(list(language.grams(chr(0x4E00 + 3 * k) * 9 + chr(0x4E01 + 3 * k) * 9, 4))) for k in range(200)}
    model = language.LanguageFilter.build(contents, 4)
    assert all(model.predict(chr(0x4E00 + 3 * k) * 5)[0] == f"l{k:03}" for k in range(200))


def test_documents_in_unknown_languages_go(spark):
    # Made-up texts: two languages to learn, and documents in neither of them.
    rng = np.random.default_rng(8)
    parts = {"aa": ["ba", "lo", "mi", "ten"], "bb": ["kru", "sch", "ig", "zu"]}
    rows = [(" ".join("".join(rng.choice(parts[lang], 2)) for _ in range(30)), lang) for lang in parts for _ in range(40)]
    strange = [("Привет, это русский текст о погоде", None), ("xqv wjq fxx qpw vvd", None), ("12 34", None)]
    docs = spark.createDataFrame([*rows, (rows[0][0][:40], None), *strange], "text string, lang string")
    kept = [r["text"] for r in corpus_pipeline.known_language(spark, docs, "").collect()]
    assert sorted(kept) == sorted([*(t for t, _ in rows), rows[0][0][:40]])


def test_ngrams_do_not_depend_on_the_pieces(monkeypatch):
    text = story(5, 300)
    whole = np.sort(np.concatenate(list(language.grams(text, 4))))
    monkeypatch.setattr(language, "CHUNK", 100)
    assert np.array_equal(whole, np.sort(np.concatenate(list(language.grams(text, 4)))))


