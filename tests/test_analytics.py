"""Graph, sketch and similarity jobs against exact plain-Python computations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from postmart import jobs
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, brute.rows(f"{root}/fetched_posts.parquet")


def parent_of(row):
    p = row["in_reply_to_status_id"]
    return None if p in (None, "", "NaN") else p


def test_reply_threads(spark, sample):
    root, fetched = sample
    lv = brute.latest(fetched, ["in_reply_to_status_id"])
    parent = {i: parent_of(r) for i, (r, _) in lv.items()}
    want = []
    for i in parent:
        seen, cur, depth = {i}, i, 0
        while parent[cur] is not None and parent[cur] in parent:
            cur = parent[cur]
            depth += 1
            if cur in seen:
                cur = depth = None
                break
            seen.add(cur)
        if cur is None:
            want.append((i, None, None, False))
        else:
            want.append((i, cur, depth, parent[cur] is not None))
    assert Counter(map(tuple, jobs.reply_threads(spark, root).collect())) == Counter(want)


def links(fetched):
    lv = brute.latest(fetched, ["in_reply_to_status_id", "in_reply_to_screen_name", "user.screen_name"])
    out = []
    for r, _ in lv.values():
        a, b = (r["user"] or {}).get("screen_name"), r["in_reply_to_screen_name"]
        if parent_of(r) is not None and a is not None and b is not None:
            out.append((a, b))
    return out


def test_reply_components(spark, sample):
    root, fetched = sample
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in links(fetched):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    want = Counter()
    for members in groups.values():
        label = min(members, key=lambda s: s.encode())
        for v in members:
            want[(v, label, len(members))] += 1
    assert Counter(map(tuple, jobs.reply_components(spark, root).collect())) == want


def test_author_rank(spark, sample):
    root, fetched = sample
    w = Counter(links(fetched))
    nodes = sorted({v for e in w for v in e})
    if not nodes:
        return
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for (a, b), c in w.items():
        m[idx[b], idx[a]] += c
        out[idx[a]] += c
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        dangling = r[out == 0].sum()
        contrib = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    got = {row.screen_name: row.rank for row in jobs.author_rank(spark, root).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) <= 1e-6 * r[idx[v]]


def test_approx_daily_authors(spark, sample):
    root, fetched = sample
    lv = brute.latest(fetched, ["created_at", "user.screen_name"])
    days = defaultdict(set)
    for r, _ in lv.values():
        d = brute.utc_date(r["created_at"])
        if d is not None:
            h = (r["user"] or {}).get("screen_name")
            days[d]
            if h is not None:
                days[d].add(h)
    got = {row.created_date: row.authors_estimate for row in jobs.approx_daily_authors(spark, root).collect()}
    assert set(got) == set(days)
    for d, hs in days.items():
        exact = len(hs)
        if exact < 100:
            assert got[d] == exact
        else:
            assert abs(got[d] - exact) <= 0.03 * exact


def test_approx_follower_quantiles(spark, sample):
    root, fetched = sample
    lv = brute.latest(fetched, ["source", "user.followers_count"])
    groups = defaultdict(list)
    for r, _ in lv.values():
        f = (r["user"] or {}).get("followers_count")
        if f is not None:
            groups[brute.anchor(r["source"])[0]].append(f)
    got = {row.label: row for row in jobs.approx_follower_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for label, values in groups.items():
        values.sort()
        n = len(values)
        row = got[label]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_top_hashtags(spark, sample):
    root, fetched = sample
    lv = brute.latest(fetched, ["text"])
    counts = Counter()
    for r, _ in lv.values():
        counts.update(brute.tags(r["text"]))
    n = len(lv)
    got = {row.tag: row.posts_estimate for row in jobs.approx_top_hashtags(spark, root).collect()}
    assert len(got) <= 20
    kth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1] if counts else 0
    for tag, est in got.items():
        assert abs(est - counts[tag]) <= 0.001 * n
        assert counts[tag] >= kth - 0.002 * n
    for tag, c in counts.items():
        if c > kth + 0.002 * n:
            assert tag in got


def shingle_set(text):
    words = regex.split(r"\s+", text.lower().strip())
    words = [w for w in words if w]
    if len(words) < 3:
        return {" ".join(words)}
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_near_duplicate_posts(spark, sample):
    root, fetched = sample
    lv = brute.latest(fetched, ["text"])
    sets = {i: shingle_set(r["text"]) for i, (r, _) in lv.items() if r["text"] is not None}
    index = defaultdict(list)
    for i, s in sets.items():
        for sh in s:
            index[sh].append(i)
    want = {}
    for i, s in sets.items():
        cands = {j for sh in s for j in index[sh] if int(j) > int(i)}
        for j in cands:
            t = sets[j]
            sim = len(s & t) / len(s | t)
            if sim >= 0.8:
                want[(i, j)] = sim
    got = {(r.id_a, r.id_b): r.similarity for r in jobs.near_duplicate_posts(spark, root).collect()}
    assert set(got) <= set(want)
    assert len(got) >= 0.95 * len(want)
    for k, sim in got.items():
        assert sim == pytest.approx(want[k], abs=1e-12)
