"""History replay with resume, and landing-line typing, against plain-Python references."""

import json
from collections import Counter, defaultdict

import pytest

from postmart import jobs
from postmart.operators.merge import AmbiguousMergeError
from postmart.plans import replay
from postmart.schemas import POST_FACT_COLUMNS, POST_FACT_SCHEMA, empty_frame
from postmart.session import new_output_root
from postmart.sources.tables import write_new
from tests import brute


def post_row(r):
    u = r["user"] or {}
    d = brute.utc_date(r["created_at"])
    return (d.strftime("%Y%m%d"), r["id"], r["text"], brute.anchor(r["source"])[0],
            u.get("screen_name"), u.get("location"), u.get("description"), u.get("url"),
            u.get("followers_count"), u.get("friends_count"), r["retweet_count"], r["favorite_count"])


def sequential_replay(fetched, start):
    """Upsert each run, oldest first, exactly as the stored-table rules say."""
    runs = defaultdict(dict)
    for r in fetched:
        if brute.has_tag(r["text"]) and not brute.is_repost(r["text"]) and brute.utc_date(r["created_at"]):
            row = post_row(r)
            runs[r["fetched_at"]][row] = None
    state = list(start)
    for run in sorted(runs):
        batch = list(runs[run])
        by_key = defaultdict(list)
        for b in batch:
            by_key[b[1]].append(b)
        stored = {s[1] for s in state if s[1] is not None}
        for k, bs in by_key.items():
            if k is not None and k in stored and len(bs) > 1:
                raise ValueError("ambiguous")
        state = [by_key[s[1]][0] if s[1] is not None and s[1] in by_key else s for s in state]
        state += [b for b in batch if b[1] is None or b[1] not in stored]
    return state


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_matches_run_by_run_and_resumes(spark, data_dir, scale, monkeypatch):
    root = f"{data_dir}/{scale}"
    fetched = brute.rows(f"{root}/fetched_posts.parquet")
    start = [tuple(r[c] for c in POST_FACT_COLUMNS) for r in brute.rows(f"{root}/post_facts.parquet")]
    try:
        want = Counter(sequential_replay(fetched, start))
    except ValueError:
        with pytest.raises(AmbiguousMergeError):
            jobs.run_history_replay(spark, root)
        return
    assert Counter(map(tuple, jobs.run_history_replay(spark, root).collect())) == want
    fp, pf = jobs.fetched_posts(spark, root), jobs.post_facts(spark, root)
    state_root = new_output_root(spark, "replay-test")
    partial = replay.replay_runs(spark, fp, pf, state_root, max_runs=6)
    assert replay.completed_runs(spark, state_root).count() == 6
    assert Counter(map(tuple, partial.collect())) != want
    # Stop in the middle of the next run: its rows are written, but not its log entry.
    def stop_after_write(df, path):
        write_new(df, path)
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(replay, "write_new", stop_after_write)
        with pytest.raises(KeyboardInterrupt):
            replay.replay_runs(spark, fp, pf, state_root)
    assert replay.completed_runs(spark, state_root).count() == 6
    resumed = jobs.run_history_replay(spark, root, state_root)
    assert Counter(map(tuple, resumed.collect())) == want
    assert replay.completed_runs(spark, state_root).count() == len({r["fetched_at"] for r in fetched})
    rebuilt = replay.replay_runs(spark, fp, empty_frame(spark, POST_FACT_SCHEMA), new_output_root(spark, "rb"))
    assert Counter(map(tuple, rebuilt.collect())) == Counter(sequential_replay(fetched, []))


def typed_reference(line):
    """(fields, None) for a valid post line, (None, reason) otherwise."""
    text = line[1:] if line.startswith("﻿") else line
    try:
        obj = json.loads(text)
    except ValueError:
        return None, "json"
    if not isinstance(obj, dict):
        return None, "object"

    def is_int(v):
        return v is None or (isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31)

    def as_text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (dict, list)):
            return ("json", json.dumps(v, sort_keys=True))
        return str(v)
    user = obj.get("user")
    if user is not None and not isinstance(user, dict):
        return None, "user"
    if not all(is_int(obj.get(c)) for c in ("retweet_count", "favorite_count")):
        return None, "counter"
    if user and not all(is_int(user.get(c)) for c in ("followers_count", "friends_count")):
        return None, "counter"
    out = {}
    for name in ["created_at", "id", "id_str", "text", "metadata", "source", "in_reply_to_status_id",
                 "in_reply_to_status_id_str", "in_reply_to_user_id", "in_reply_to_user_id_str",
                 "in_reply_to_screen_name", "geo", "coordinates", "place", "contributors",
                 "is_quote_status", "favorited", "retweeted"]:
        out[name] = as_text(obj[name]) if name in obj else ""
    out["retweet_count"], out["favorite_count"] = obj.get("retweet_count"), obj.get("favorite_count")
    out["user"] = None if user is None else {k: (user.get(k) if k.endswith("_count") else as_text(user.get(k)))
                                             for k in ["id", "id_str", "name", "screen_name", "location",
                                                       "description", "url", "followers_count",
                                                       "friends_count", "created_at"]}
    return out, None


def comparable(v):
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return ("json", json.dumps(json.loads(v), sort_keys=True))
        except ValueError:
            return v
    if isinstance(v, dict):
        return tuple(sorted((k, comparable(x)) for k, x in v.items()))
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_typing(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    lines = brute.rows(f"{root}/landing_lines.parquet")
    want_good, want_bad = Counter(), Counter()
    for ln in lines:
        fields, reason = typed_reference(ln["value"])
        key = (ln["file_name"], ln["line_no"])
        if fields is None:
            want_bad[key] += 1
        else:
            want_good[(key, tuple(sorted((k, comparable(v)) for k, v in fields.items())))] += 1
    got = jobs.landing_typed_ingest(spark, root).collect()
    got_good = Counter(((r.file_name, r.line_no),
                        tuple(sorted((k, comparable(v.asDict() if hasattr(v, "asDict") else v))
                                     for k, v in r.asDict().items() if k not in ("file_name", "line_no"))))
                       for r in got)
    assert got_good == want_good
    assert sum(want_bad.values()) + sum(want_good.values()) == len(lines)
