"""Jobs over the whole archive, against reference SQL, linear algebra and plain walks over small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from tests import rows as R
from tests.compare import diff
from typewise.operators import history, network
from typewise.sources.statuses import post_table

DAY = dt.timedelta(days=1)


# -- reposts --------------------------------------------------------------------------

def _solved(links, damping=0.85):
    """Influence by solving the equations for all authors at once."""
    authors = sorted({a for link in links for a in link})
    at = {a: i for i, a in enumerate(authors)}
    n = len(authors)
    passed = np.zeros((n, n))
    for (a, b), w in links.items():
        passed[at[b], at[a]] = w
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.where(out, out, 1), 1 / n)
    return dict(zip(authors, np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / n))))


def _check_influence(found, links):
    expected = _solved(links)
    assert {r.user_id for r in found} == set(expected)
    assert sum(r.influence for r in found) == pytest.approx(1)
    for r in found:
        assert r.influence == pytest.approx(expected[r.user_id], rel=1e-8)
        assert r.reposts == sum(w for (_, b), w in links.items() if b == r.user_id)
        assert r.reposters == sum(b == r.user_id for _, b in links)


def _links(spark, links):
    return spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "source long, target long, reposts long")


def test_influence_solves_its_equations(spark):
    rng = random.Random(3)
    links = {(rng.randrange(40), rng.choice([1, 2, rng.randrange(60)])): rng.randint(1, 9) for _ in range(150)}
    links = {(a, b): w for (a, b), w in links.items() if a != b}
    _check_influence(network.repost_influence(_links(spark, links)).collect(), links)
    circle = {(1, 2): 1, (2, 1): 5}
    _check_influence(network.repost_influence(_links(spark, circle)).collect(), circle)
    assert network.repost_influence(_links(spark, {})).collect() == []


# -- replies --------------------------------------------------------------------------

def _walk(parents, post):
    """Root, depth and whether the root is stored, step by step; nothing for a circle."""
    at, depth, seen = parents[post], 1, {post}
    while parents.get(at):
        if at in seen:
            return None, None, None
        seen.add(at)
        at, depth = parents[at], depth + 1
    return at, depth, at in parents


def _check_threads(found, parents):
    assert {r.post_id for r in found} == {p for p, up in parents.items() if up}
    for r in found:
        assert (r.root_id, r.depth, r.root_stored) == _walk(parents, r.post_id)


def test_threads_equal_a_walk_up_every_chain(spark):
    rng = random.Random(8)
    parents = {i: i - 1 for i in range(2, 300)} | {1: None}  # one long chain
    parents |= {i: rng.choice([0, None, 5000 + rng.randrange(9), rng.randrange(1000, i + 1)]) for i in range(1000, 1200)}
    parents |= {2000: 2000, 2001: 2002, 2002: 2003, 2003: 2001, 2004: 2003, 2005: 2004}  # circles, and ways into them
    rows = [R.status(i, i % 7, reply=up) for i, up in parents.items()]
    rows += [R.status(1, 1, reply=77, fetched=R.T0 - DAY), rows[5]]  # an earlier version and a repeated row
    _check_threads(network.reply_threads(R.statuses(spark, rows)).collect(), parents)
    assert network.reply_threads(R.statuses(spark, [])).collect() == []


# -- profiles over time ---------------------------------------------------------------

def test_profiles_at_the_time_of_posts(spark):
    snapshots = R.profiles(spark, [R.profile(1, followers=5, fetched=R.T0 + 5 * DAY), R.profile(1, followers=9, fetched=R.T0 + 9 * DAY),
                                   R.profile(1, followers=70, fetched=R.T0 + 70 * DAY)])
    days = [3, 5, 8, 9, 40, 69, 70, 200]
    posts = post_table(R.statuses(spark, [R.status(d, 1, created=R.T0 + d * DAY) for d in days] + [R.status(999, 2)]))
    found = {r.post_id: r for r in history.profile_at_post(posts, snapshots).collect()}
    assert [found[d].followers_count for d in days] == [5, 5, 5, 9, 9, 9, 70, 70]
    assert [d for d in days if found[d].is_later] == [3]
    assert found[999][2:] == (None,) * 6


def test_periods_of_long_histories(spark):
    """A value that comes back starts a new period, whatever stretches of time lie between snapshots."""
    counts = [1, 1, None, None, 2, 1, 1, 1]
    days = [0, 1, 2, 40, 41, 100, 400, 401]
    snapshots = [R.profile(1, followers=c, fetched=R.T0 + d * DAY) for c, d in zip(counts, days)]
    found = history.profile_history(R.profiles(spark, [*snapshots, snapshots[3]])).orderBy("valid_from").collect()
    periods = [(r.value, (r.valid_from - R.T0).days, r.valid_to and (r.valid_to - R.T0).days, r.snapshots)
               for r in found if r.field == "followers_count"]
    assert periods == [("1", 0, 2, 2), (None, 2, 41, 2), ("2", 41, 100, 1), ("1", 100, None, 3)]
    assert [(r.value, r.valid_to, r.snapshots) for r in found if r.field == "url"] == [(None, None, 8)]


# -- bursts ---------------------------------------------------------------------------

def _plain_bursts(times):
    """Cheapest states of all gaps by cost and number of busy gaps, and the bursts that they form."""
    times = sorted(times)
    gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
    if not gaps or not sum(gaps):
        return []
    mean, switch = sum(gaps) / len(gaps), math.log(len(gaps))
    best = {False: (0.0, 0, ()), True: None}  # nothing is busy before the first gap
    for x in gaps:
        options = {False: [(c + x / mean, n, (*s, False)) for c, n, s in filter(None, best.values())],
                   True: [(v[0] + 2 * x / mean - math.log(2) + (0 if was else switch), v[1] + 1, (*v[2], True)) for was, v in best.items() if v]}
        best = {state: min(found, key=lambda v: (round(v[0], 9), v[1])) for state, found in options.items()}
    states, found = min(best.values(), key=lambda v: (round(v[0], 9), v[1]))[2], []
    for busy, run in itertools.groupby(enumerate(states), lambda s: s[1]):
        at = [i for i, _ in run]
        found += [(times[at[0]], times[at[-1] + 1], len(at) + 1)] if busy else []
    return found


def test_bursts_equal_the_cheapest_states(spark):
    from typewise.operators.bursts import posting_bursts
    rng = random.Random(5)
    times = {user: [R.T0 + dt.timedelta(minutes=m) for m in itertools.accumulate(
        rng.choice([0, 1, 3, 50, 700, 9000]) if user % 3 else rng.choice([2, 2, 2, 4000]) for _ in range(rng.randrange(1, 120)))] for user in range(40)}
    times |= {50: [R.T0] * 4, 51: [R.T0], 52: [R.T0] * 3 + [R.T0 + DAY], 53: [R.T0] * 5 + [R.T0 + 100 * DAY]}
    ids = itertools.count()
    posts = spark.createDataFrame([(next(ids), user, at) for user, all_ in times.items() for at in all_], "post_id long, user_id long, created_at timestamp")
    found = posting_bursts(posts).collect()
    assert sorted(map(tuple, found)) == sorted((u, *b) for u, all_ in times.items() for b in _plain_bursts(all_))
    assert len(found) > 40


# -- phrases --------------------------------------------------------------------------

def _plain_phrases(tokens, least):
    """Every run of words in every post, counted one by one."""
    used = {}
    posts = itertools.groupby(sorted(tokens, key=lambda t: (t.user_id, t.post_id, t.idx)), lambda t: (t.user_id, t.post_id))
    for post, row in posts:
        for alpha, run in itertools.groupby(row, lambda t: t["class"] == "alpha"):
            words = [t.token.lower() for t in run] if alpha else []
            for i, j in itertools.combinations(range(len(words) + 1), 2):
                if j - i > 1:
                    used.setdefault(" ".join(words[i:j]), set()).add(post)
    counted = ((p, p.count(" ") + 1, len({u for u, _ in posts}), len(posts)) for p, posts in used.items())
    return sorted(c for c in counted if c[2] >= least)
