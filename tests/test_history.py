"""Fetch-history jobs against plain-Python references on the sample tables."""

import datetime as dt
import json
import unicodedata
from collections import Counter, defaultdict

import pytest
import regex

from postmart import jobs
from tests import brute

SCALES = ["sf0.01", "odd"]


def naive(ts):
    return None if ts is None else ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module", params=SCALES)
def sample(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, brute.rows(f"{root}/fetched_posts.parquet")


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_hashtag_match_and_repost_exclusion(spark, sample):
    root, fetched = sample
    want = bag((r["id"], naive(r["fetched_at"]), r["text"]) for r in fetched if brute.has_tag(r["text"]))
    assert bag(jobs.hashtag_match(spark, root).collect()) == want
    want = bag((r["id"], naive(r["fetched_at"]), r["text"]) for r in fetched if not brute.is_repost(r["text"]))
    assert bag(jobs.repost_exclusion(spark, root).collect()) == want


def test_utc_creation_dates(spark, sample):
    root, fetched = sample
    want = bag((r["id"], naive(r["fetched_at"]), brute.utc_date(r["created_at"]),
                brute.utc_date((r["user"] or {}).get("created_at"))) for r in fetched)
    assert bag(jobs.utc_creation_dates(spark, root).collect()) == want
    assert bag(jobs.sql_date_function(spark, root).collect()) == bag(t[:3] for t in want.elements())


def test_client_anchor_parts_and_pairs(spark, sample):
    root, fetched = sample
    sources = {r["source"] for r in fetched}
    want = {(s, *brute.anchor(s)) for s in sources}
    assert bag(jobs.client_anchor_parts(spark, root).collect()) == Counter(want)
    pairs = {brute.anchor(s) for s in sources}
    assert bag(jobs.client_pairs(spark, root).collect()) == Counter(pairs)


def test_author_pairs_and_calendar(spark, sample):
    root, fetched = sample
    pairs = {((r["user"] or {}).get("screen_name"), (r["user"] or {}).get("name")) for r in fetched}
    assert bag(jobs.author_pairs(spark, root).collect()) == Counter(pairs)
    days = {brute.utc_date(r["created_at"]) for r in fetched} - {None}
    want = {(d.strftime("%Y%m%d"), d, d.year, d.month, d.day) for d in days}
    assert bag(jobs.calendar_from_fetches(spark, root).collect()) == Counter(want)


def test_latest_post_versions(spark, sample):
    root, fetched = sample
    lv = brute.latest(fetched)
    got = {r.id: r for r in jobs.latest_post_versions(spark, root).collect()}
    assert set(got) == set(lv)
    tied = defaultdict(set)
    for r in fetched:
        if r["id"] is not None and brute._rank(r) == brute._rank(lv[r["id"]][0]):
            tied[r["id"]].add(brute.utc_date(r["created_at"]))
    for i, (row, runs) in lv.items():
        g = got[i]
        assert (naive(row["fetched_at"]), runs, row["retweet_count"], row["favorite_count"]) == \
               (g.fetched_at, g.fetch_count, g.retweet_count, g.favorite_count)
        # Distinct rows may tie on every ranking column; any of them is a valid latest version.
        assert g.created_date in tied[i]


def test_hashtag_counts_and_pairs(spark, sample):
    root, fetched = sample
    lv = brute.latest(fetched, ["text"])
    counts, pairs = Counter(), Counter()
    for row, _ in lv.values():
        ts = sorted(brute.tags(row["text"]))
        counts.update(ts)
        pairs.update((a, b) for i, a in enumerate(ts) for b in ts[i + 1:])
    assert bag(jobs.hashtag_counts(spark, root).collect()) == Counter(counts.items())
    assert bag(jobs.hashtag_pairs(spark, root).collect()) == Counter((a, b, n) for (a, b), n in pairs.items())


def test_late_arrivals_and_quality(spark, sample):
    root, fetched = sample
    runs = defaultdict(list)
    for r in fetched:
        runs[r["fetched_at"]].append(r)
    late_want, quality_want = [], []
    for run, rs in runs.items():
        ids = {r["id"] for r in rs if r["id"] is not None}
        lags = {}
        unparsed = set()
        for r in rs:
            d = brute.utc_date(r["created_at"])
            if d is None:
                unparsed.add(r["id"])
                continue
            lag = (run.astimezone(dt.timezone.utc).date() - d).days
            lags[r["id"]] = max(lags.get(r["id"], lag), lag)
        late = {i for i, lag in lags.items() if i is not None and lag >= 3}
        late_want.append((naive(run), len(ids), len(late), len(unparsed - {None}),
                          max(lags.values()) if lags else None))
        distinct = {repr(sorted(r.items(), key=lambda kv: kv[0])) for r in rs}
        quality_want.append((naive(run), len(rs), len(rs) - len(distinct),
                             sum(r["id"] is None for r in rs),
                             sum(brute.utc_date(r["created_at"]) is None for r in rs),
                             sum(brute.anchor(r["source"])[0] in (None, "") for r in rs),
                             sum(r["user"] is None for r in rs),
                             sum(r["in_reply_to_status_id"] in ("NaN", "") for r in rs)))
    assert bag(jobs.late_arrivals_by_run(spark, root).collect()) == bag(late_want)
    assert bag(jobs.fetch_quality_report(spark, root).collect()) == bag(quality_want)


def test_hourly_volume_and_top_authors(spark, sample):
    root, fetched = sample
    lv = brute.latest(fetched, ["created_at", "user.screen_name"])
    hours = defaultdict(lambda: [0, set()])
    per_day = defaultdict(Counter)
    for row, _ in lv.values():
        inst = brute.creation_instant(row["created_at"])
        handle = (row["user"] or {}).get("screen_name")
        if inst is not None:
            h = inst.replace(minute=0, second=0, microsecond=0, tzinfo=None)
            hours[h][0] += 1
            if handle is not None:
                hours[h][1].add(handle)
            if handle is not None:
                per_day[inst.date()][handle] += 1
    assert bag(jobs.hourly_post_volume(spark, root).collect()) == \
        bag((h, n, len(a)) for h, (n, a) in hours.items())
    want = []
    for d, c in per_day.items():
        top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
        want += [(d, i + 1, h, n) for i, (h, n) in enumerate(top)]
    assert bag(jobs.top_authors_per_day(spark, root).collect()) == bag(want)


def test_author_activity_sessions(spark, sample):
    root, fetched = sample
    lv = brute.latest(fetched, ["created_at", "user.screen_name"])
    by_handle = defaultdict(list)
    for row, _ in lv.values():
        inst = brute.creation_instant(row["created_at"])
        handle = (row["user"] or {}).get("screen_name")
        if inst is not None and handle is not None:
            by_handle[handle].append(inst.replace(tzinfo=None))
    want = []
    gap = dt.timedelta(minutes=30)
    for h, ts in by_handle.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > gap:
                want.append((h, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((h, start, last, n))
    assert bag(jobs.author_activity_sessions(spark, root).collect()) == bag(want)


def test_follower_latest_and_name_history(spark, sample):
    root, fetched = sample
    best = {}
    obs = defaultdict(set)
    for r in fetched:
        u = r["user"] or {}
        h = u.get("screen_name")
        if h is None:
            continue
        key = (r["fetched_at"], -1 if u["followers_count"] is None else u["followers_count"],
               -1 if u["friends_count"] is None else u["friends_count"])
        if h not in best or key > best[h][0]:
            best[h] = (key, (h, naive(r["fetched_at"]), u["followers_count"], u["friends_count"]))
        obs[h].add((r["fetched_at"], u["name"]))
    assert bag(jobs.follower_latest(spark, root).collect()) == bag(v for _, v in best.values())
    want = []
    for h, o in obs.items():
        seq = sorted(o, key=lambda x: (x[0], x[1] is not None, (x[1] or "").encode()))
        versions = []
        for t, name in seq:
            if not versions or versions[-1][1] != name:
                versions.append((t, name))
        for i, (t, name) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            want.append((h, name, naive(t), naive(nxt)))
    assert bag(jobs.author_name_history(spark, root).collect()) == bag(want)


def test_edges_and_reposts(spark, sample):
    root, fetched = sample
    lv = brute.latest(fetched, ["text", "user.screen_name", "in_reply_to_status_id", "in_reply_to_screen_name"])
    replies, origins, mention = Counter(), defaultdict(lambda: [0, set()]), Counter()
    for row, _ in lv.values():
        u = row["user"] or {}
        p = row["in_reply_to_status_id"]
        if p not in (None, "", "NaN"):
            replies[(u.get("screen_name"), row["in_reply_to_screen_name"])] += 1
        text = row["text"] or ""
        if text.startswith("RT @"):
            o = origins[text[4:].split(":", 1)[0]]
            o[0] += 1
            if u.get("screen_name") is not None:
                o[1].add(u["screen_name"])
        if u.get("screen_name") is not None:
            body = regex.sub(r"^RT @[^:]*: ", "", text)
            ms = {m.lower() for m in regex.findall(r"(?<![\p{L}\p{N}_])@([A-Za-z0-9_]+)", body)}
            mention.update((u["screen_name"].lower(), m) for m in ms)
    assert bag(jobs.reply_edges(spark, root).collect()) == bag((a, b, n) for (a, b), n in replies.items())
    assert bag(jobs.repost_origins(spark, root).collect()) == \
        bag((o, n, len(s)) for o, (n, s) in origins.items())
    assert bag(jobs.mention_edges(spark, root).collect()) == bag((a, b, n) for (a, b), n in mention.items())


def test_copy_text_clusters(spark, sample):
    root, fetched = sample
    lv = brute.latest(fetched, ["text", "user.screen_name"])
    groups = defaultdict(lambda: [0, set()])
    for row, _ in lv.values():
        h = (row["user"] or {}).get("screen_name")
        if row["text"] is None or h is None:
            continue
        norm = regex.sub(r"\s+", " ", unicodedata.normalize("NFC", row["text"]).lower()).strip(" ")
        g = groups[norm]
        g[0] += 1
        g[1].add(h)
    want = [(t, n, len(a)) for t, (n, a) in groups.items() if len(a) >= 2]
    assert bag(jobs.copy_text_clusters(spark, root).collect()) == bag(want)


def test_latest_posts_cap(spark, sample):
    root, fetched = sample
    newest = max(r["fetched_at"] for r in fetched)
    keep = {}
    for r in fetched:
        if r["fetched_at"] == newest and r["id"] is not None and brute.has_tag(r["text"]) \
                and not brute.is_repost(r["text"]):
            keep[repr(sorted(r.items(), key=lambda kv: kv[0]))] = r
    rows = sorted(keep.values(), key=lambda r: -int(r["id"]))
    cut = int(rows[min(len(rows), 900) - 1]["id"]) if rows else None
    want = Counter(r["id"] for r in rows if int(r["id"]) >= cut)
    got = Counter(r.id for r in jobs.latest_posts_cap(spark, root).collect())
    assert got == want
    small = Counter(r.id for r in jobs.latest_posts_cap(spark, root, n=10).collect())
    cut10 = int(rows[min(len(rows), 10) - 1]["id"])
    assert small == Counter(r["id"] for r in rows if int(r["id"]) >= cut10)


def delta(before, after, field):
    if before.get(field) is None or after.get(field) is None:
        return None
    return after[field] - before[field]


def test_author_profile_changes(spark, sample):
    root, fetched = sample
    fields = ["followers_count", "friends_count", "name", "location", "description", "url"]

    def n(v):
        return (0,) if v is None else (1, v)
    best = {}
    for r in fetched:
        u = r["user"] or {}
        h = u.get("screen_name")
        if h is None:
            continue
        key = tuple(n(u.get(f)) for f in fields)
        k = (h, r["fetched_at"])
        if k not in best or key > best[k][0]:
            best[k] = (key, u)
    by_handle = defaultdict(list)
    for (h, t), (_, u) in best.items():
        by_handle[h].append((t, u))
    want = []
    order = ["name", "location", "description", "url", "followers_count", "friends_count"]
    for h, seq in by_handle.items():
        seq.sort(key=lambda x: x[0])
        for (t0, u0), (t1, u1) in zip(seq, seq[1:]):
            changed = [f for f in order if u0.get(f) != u1.get(f)]
            if changed:
                want.append((h, naive(t1), naive(t0), changed, u1.get("followers_count"),
                             delta(u0, u1, "followers_count"), delta(u0, u1, "friends_count")))
    got = [(r.screen_name, r.fetched_at, r.previous_fetched_at, list(r.changed_fields), r.followers_count,
            r.followers_delta, r.friends_delta) for r in jobs.author_profile_changes(spark, root).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_client_share_by_run(spark, sample):
    root, fetched = sample
    per_run = defaultdict(dict)

    def n(v):
        return (0,) if v is None else (1, v)
    for r in fetched:
        if r["id"] is None:
            continue
        key = (n(r["retweet_count"]), n(r["favorite_count"]), n(r["source"]))
        cur = per_run[r["fetched_at"]].get(r["id"])
        if cur is None or key > cur[0]:
            per_run[r["fetched_at"]][r["id"]] = (key, r["source"])
    want = Counter()
    for run, posts in per_run.items():
        labels = Counter(brute.anchor(s)[0] for _, s in posts.values())
        for label, c in labels.items():
            want[(naive(run), label, c, c / len(posts))] += 1
    got = Counter((r.fetched_at, r.label, r.posts, r.share) for r in jobs.client_share_by_run(spark, root).collect())
    assert got == want


def test_hashtag_daily_trend(spark, sample):
    root, fetched = sample
    lv = brute.latest(fetched, ["created_at", "text"])
    counts = Counter()
    for r, _ in lv.values():
        d = brute.utc_date(r["created_at"])
        if d is not None:
            for t in brute.tags(r["text"]):
                counts[(t, d)] += 1
    want = Counter()
    for (t, d), n in counts.items():
        prev = counts.get((t, d - dt.timedelta(days=1)), 0)
        want[(d, t, n, prev, n - prev)] += 1
    assert bag(jobs.hashtag_daily_trend(spark, root).collect()) == want


def test_reply_latency(spark, sample):
    root, fetched = sample
    lv = brute.latest(fetched, ["created_at", "in_reply_to_status_id", "user.screen_name"])
    posts = {}
    for i, (r, _) in lv.items():
        ts = brute.creation_instant(r["created_at"])
        if ts is not None:
            posts[i] = (ts, r["in_reply_to_status_id"], (r["user"] or {}).get("screen_name"))
    first = {}
    for i, (ts, parent, _) in posts.items():
        if parent not in (None, "", "NaN"):
            f, n = first.get(parent, (ts, 0))
            first[parent] = (min(f, ts), n + 1)
    per_author = defaultdict(list)
    for i, (ts, _, author) in posts.items():
        if author is not None and i in first:
            f, n = first[i]
            per_author[author].append(((f - ts).total_seconds(), n))
    got = {r.screen_name: r for r in jobs.reply_latency(spark, root).collect()}
    assert set(got) == set(per_author)
    for author, items in per_author.items():
        lat = sorted(s for s, _ in items)
        g = got[author]
        assert g.posts_replied == len(items) and g.replies == sum(n for _, n in items)
        assert g.min_latency_s == lat[0]
        assert g.mean_latency_s == pytest.approx(sum(lat) / len(lat))
        assert g.median_latency_s in lat


def run_best(fetched, carried):
    """(id, run) -> top-ranked row of that run, ties broken as the jobs break them."""
    groups = defaultdict(list)
    for r in fetched:
        if r["id"] is not None:
            groups[(r["id"], r["fetched_at"])].append(r)
    out = {}
    for k, rows in groups.items():
        out[k] = brute.latest(rows, carried)[k[0]][0]
    return out


def test_post_snapshots(spark, sample):
    root, fetched = sample
    best = run_best(fetched, ["created_at", "user.screen_name", "user.followers_count", "user.friends_count"])
    want = Counter()
    for (i, run), r in best.items():
        d = brute.utc_date(r["created_at"])
        u = r["user"] or {}
        want[(i, naive(run), d.strftime("%Y%m%d") if d else None, u.get("screen_name"), r["retweet_count"],
              r["favorite_count"], u.get("followers_count"), u.get("friends_count"))] += 1
    assert bag(jobs.post_snapshots(spark, root).collect()) == want


def test_engagement_growth(spark, sample):
    root, fetched = sample
    best = run_best(fetched, [])
    per_id = defaultdict(list)
    for (i, run), r in best.items():
        per_id[i].append((run, r["retweet_count"], r["favorite_count"]))
    want = Counter()
    for i, snaps in per_id.items():
        if len(snaps) < 2:
            continue
        snaps.sort(key=lambda s: s[0])
        (t0, r0, f0), (t1, r1, f1) = snaps[0], snaps[-1]
        want[(i, naive(t0), naive(t1), None if r0 is None or r1 is None else r1 - r0,
              None if f0 is None or f1 is None else f1 - f0)] += 1
    assert bag(jobs.engagement_growth(spark, root).collect()) == want


def language_of(metadata):
    try:
        obj = json.loads(metadata) if metadata else None
    except ValueError:
        return None
    if not isinstance(obj, dict) or obj.get("iso_language_code") is None:
        return None
    v = obj["iso_language_code"]
    return v if isinstance(v, str) else json.dumps(v)


def test_client_share_and_language_counts(spark, sample):
    root, fetched = sample
    lv = brute.latest(fetched, ["created_at", "source"])
    per_day = defaultdict(Counter)
    for r, _ in lv.values():
        d = brute.utc_date(r["created_at"])
        if d is not None:
            per_day[d][brute.anchor(r["source"])[0]] += 1
    got = {(r.created_date, r.label): (r.posts, r.share) for r in jobs.client_share_daily(spark, root).collect()}
    want = {(d, label): (n, n / sum(c.values())) for d, c in per_day.items() for label, n in c.items()}
    assert set(got) == set(want)
    for k, (n, share) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(share)
    lv = brute.latest(fetched, ["created_at", "metadata"])
    langs = Counter()
    for r, _ in lv.values():
        d = brute.utc_date(r["created_at"])
        if d is not None:
            langs[(d, language_of(r["metadata"]))] += 1
    assert bag(jobs.language_daily_counts(spark, root).collect()) == Counter((d, lang, n) for (d, lang), n in langs.items())
