"""Cursor walks against a brute-force walk in plain Python, on built pages with
loops, dangling cursors, re-recorded pages, error bodies and a missing first page,
and on the stored recordings."""

import datetime as dt
import json

from tests.conftest import data_dir
from vitrine.operators import api
from vitrine.plans import connectors

SCHEMA = ("response_id bigint, request_id bigint, query string, start_time string, end_time string, "
          "page_token string, fetched_at timestamp, body string")


def brute_walk(rows):
    """Reference walk: dict of request_id -> list of visited response ids."""
    by_req = {}
    for r in rows:
        by_req.setdefault(r["request_id"], []).append(r)
    out = {}
    for req, rs in by_req.items():
        best = {}
        for r in sorted(rs, key=lambda r: (r["fetched_at"], r["response_id"])):
            best.setdefault(r["page_token"], r)
        visited, used = [], set()
        node = best.get(None)
        while node is not None:
            visited.append(node["response_id"])
            try:
                body = json.loads(node["body"])
                token = (body.get("meta") or {}).get("next_token") if isinstance(body, dict) else None
            except ValueError:
                token = None
            if token is None or token in used:
                break
            used.add(token)
            node = best.get(token)
        out[req] = visited
    return out


def _page(rid, req, token, nxt, t, posts=1, raw=None):
    body = raw if raw is not None else json.dumps(
        {"data": [{"id": f"{rid}-{i}", "text": "made-up post"} for i in range(posts)],
         **({"meta": {"next_token": nxt}} if nxt else {"meta": {}})})
    return dict(response_id=rid, request_id=req, query="placa de vídeo", start_time="2026-06-01T00:00:00.00Z",
                end_time="2026-06-02T00:00:00.00Z", page_token=token,
                fetched_at=dt.datetime(2026, 6, 2, 0, 0, t), body=body)


BUILT = [
    # window 1: a -> b -> end, with page b recorded twice (the earlier fetch counts)
    _page(1, 1, None, "a", 0), _page(2, 1, "a", "b", 1), _page(3, 1, "b", None, 3), _page(4, 1, "b", None, 2, posts=5),
    # window 2: a loop back to an earlier token
    _page(5, 2, None, "x", 0), _page(6, 2, "x", "y", 1), _page(7, 2, "y", "x", 2),
    # window 3: a cursor to a page never recorded
    _page(8, 3, None, "gone", 0),
    # window 4: no first page
    _page(9, 4, "p", None, 0),
    # window 5: an error body ends the walk
    _page(10, 5, None, None, 0, raw='{"errors": [{"message": "made-up failure"}]}'),
    # window 6: a long chain
    *[_page(100 + i, 6, None if i == 0 else f"t{i}", f"t{i + 1}" if i < 40 else None, i) for i in range(41)],
]


def test_walk_matches_brute_force_on_built_pages(spark):
    pages = spark.createDataFrame(BUILT, SCHEMA)
    visited = api.walk(pages).collect()
    got = {}
    for r in sorted(visited, key=lambda r: (r.request_id, r.page_seq)):
        got.setdefault(r.request_id, []).append(r.response_id)
    expected = {k: v for k, v in brute_walk(BUILT).items() if v}
    assert got == expected
    chains = {r.request_id: r for r in api.cursor_chains(pages, api.walk(pages)).collect()}
    assert {k: v.end_reason for k, v in chains.items()} == {
        1: "complete", 2: "loop", 3: "dangling", 4: "no_first_page", 5: "error", 6: "complete"}
    assert chains[1].unreached == 1 and chains[1].posts_reached == 7
    assert chains[2].pages_reached == 3 and chains[6].pages_reached == 41


def test_walk_matches_brute_force_on_stored_pages(spark):
    root = data_dir("sf0.1")
    pages = spark.read.parquet(f"{root}/api_pages.parquet")
    rows = [r.asDict() for r in pages.collect()]
    expected = {k: v for k, v in brute_walk(rows).items() if v}
    got = {}
    for r in sorted(api.walk(pages).collect(), key=lambda r: (r.request_id, r.page_seq)):
        got.setdefault(r.request_id, []).append(r.response_id)
    assert got == expected


def test_replay_lands_pages_in_order(spark):
    root = data_dir("sf0.01")
    out = connectors.replay_api_search(spark, root).collect()
    seqs = {}
    for r in out:
        seqs.setdefault(r.request_id, []).append(r.page_seq)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in seqs.values())


def test_request_url_encoding(spark):
    pages = spark.createDataFrame(BUILT[:1], SCHEMA)
    url = api.request_windows(pages).first().url
    assert "query=placa+de+v%C3%ADdeo&" in url and url.endswith("end_time=2026-06-02T00:00:00.00Z")
