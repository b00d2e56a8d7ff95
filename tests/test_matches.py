"""Which fetch answered a request: against brute force, in batch and as streams."""

import datetime as dt
import random

from lurelens.operators import waits
from lurelens.sources.tables import PAGE_FETCHES, URL_SUBMISSIONS
from lurelens.streaming import jobs, matches

T0 = dt.datetime(2026, 2, 2, 12, 0, 0)


def made_up_feeds(seed, n=150):
    """Made-up requests and fetches of three pages over five days, some at one time."""
    rng = random.Random(seed)

    def at():
        return T0 + dt.timedelta(minutes=rng.choice([rng.randrange(7200), 60 * rng.randrange(120)]), microseconds=rng.choice([0, 250_000]))
    urls = ["https://a.example/x", "https://a.example/X", "https://b.example/"]
    asked = [(i, rng.choice([" HTTPS://A.example/x#top", *urls, "mailto:x"]), at(), T0, "api") for i in range(n)]
    fetched = [(i, rng.choice(urls), None, at(), rng.choice([200, 404]), None, rng.choice([b"<p>x</p>", b""]), None, 1)
               for i in range(n // 4)]
    return asked + asked[:5], fetched + fetched[:3]


def brute_force(asked, fetched):
    out = {}
    for sid, url, at, *_ in asked:
        url = url.strip().replace("HTTPS://A", "https://a").split("#")[0]
        later = sorted((f[3], f[0], f[4] == 200 and f[6] != b"") for f in fetched if f[1] == url and f[3] >= at)
        if later and url != "mailto:x":
            out[sid] = (url, later[0][1], "ok" if later[0][2] else "failed", (later[0][0] - at).total_seconds())
    return out


def test_streams_match_late_rows_after_a_restart(spark, tmp_path):
    asked, fetched = made_up_feeds(1)
    random.Random(2).shuffle(asked)
    random.Random(3).shuffle(fetched)
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))

    def run(checkpoint=checkpoint):
        matches.start_match_fetches(jobs.read_submission_stream(spark, f"{landing}/asked*"),
                                    jobs.read_fetch_stream(spark, f"{landing}/fetched*"), table, checkpoint,
                                    available_now=True).awaitTermination()
        rows = matches.read_matches(spark, table).collect()
        assert len(rows) == len({r.submission_id for r in rows})
        return {r.submission_id: tuple(r)[1:] for r in rows}

    for part, (a, f) in enumerate(((100, 0), (30, 10), (0, 20), (25, 10))):  # rows that arrive before each run
        spark.createDataFrame(asked[:a], URL_SUBMISSIONS).coalesce(1).write.parquet(f"{landing}/asked{part}")
        spark.createDataFrame(fetched[:f], PAGE_FETCHES).coalesce(1).write.parquet(f"{landing}/fetched{part}")
        asked, fetched = asked[a:], fetched[f:]
        got = run()
    want = brute_force(*made_up_feeds(1))
    assert want and got == want
    assert run() == want
    assert run(str(tmp_path / "again")) == want  # all rows once more, in one batch


def test_events_of_an_hour_and_of_later_ones(spark):
    events = spark.createDataFrame(
        [("u", T0, 1, None, None), ("u", T0, None, 8, "ok"), ("u", T0, None, 7, "failed"),
         ("u", T0 + dt.timedelta(seconds=1), 2, None, None), ("u", T0 + dt.timedelta(hours=50), None, 9, "ok"),
         ("u", T0 + dt.timedelta(hours=51), 3, None, None), ("v", T0, 4, None, None)], waits.EVENTS)
    got = {r.submission_id: (r.fetch_id, r.wait_seconds) for r in waits.best_matches(waits.first_fetch_after(events)).collect()}
    assert got == {1: (7, 0.0), 2: (9, 50 * 3600 - 1.0)}
