"""Recorded search-API pages: request URLs, cursor walks, posts and users.

A request window's pages form a linked list through ``meta.next_token``. The
walk from the first page is computed for all windows at once by pointer
doubling: each round joins the pages reached so far with the page 2^k steps
ahead, so a chain of L pages needs about log2(L) rounds of joins on unique page
keys. No window is ever gathered into one task, however long its chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.timestamps import iso_ntz
from vitrine.session import ensure_checkpoint_dir

API_BASE = "https://api.example/2/tweets/search/recent"
# Field lists requested from the search API.
TWEET_FIELDS = "author_id,conversation_id,created_at,id,in_reply_to_user_id,public_metrics,lang,text"
EXPANSIONS = "author_id"
USER_FIELDS = "id,name,username,created_at"

PAGE_SCHEMA = (
    "data array<struct<id string, author_id string, conversation_id string, created_at string, "
    "in_reply_to_user_id string, public_metrics struct<retweet_count bigint, reply_count bigint, "
    "like_count bigint, quote_count bigint>, lang string, text string>>, "
    "includes struct<users array<struct<id string, name string, username string, created_at string>>>, "
    "meta struct<next_token string>"
)
_API_TIME_SUFFIX = r"\.\d+Z"


def request_windows(pages: DataFrame) -> DataFrame:
    """One search URL per request window, from the window's earliest recording."""
    first = pages.groupBy("request_id").agg(
        F.min(F.struct("response_id", "query", "start_time", "end_time")).alias("f")
    )
    url = F.concat(
        F.lit(f"{API_BASE}?query="), F.url_encode(F.col("f.query")),
        F.lit(f"&tweet.fields={TWEET_FIELDS}&expansions={EXPANSIONS}&user.fields={USER_FIELDS}&start_time="),
        F.col("f.start_time"), F.lit("&end_time="), F.col("f.end_time"),
    )
    return first.select(
        "request_id", F.col("f.query").alias("query"), F.col("f.start_time").alias("start_time"),
        F.col("f.end_time").alias("end_time"), url.alias("url"),
    )


def _nodes(pages: DataFrame) -> DataFrame:
    """One page per (window, token): among re-recordings the earliest fetch, then
    the smallest response id. The first page has a NULL token."""
    next_token = F.from_json("body", "meta struct<next_token string>").meta.next_token
    best = pages.groupBy("request_id", "page_token").agg(
        F.min(F.struct("fetched_at", "response_id", next_token.alias("next_token"))).alias("w")
    )
    return best.select("request_id", "page_token", "w.response_id", "w.next_token")


def _successors(nodes: DataFrame) -> DataFrame:
    """Each page's next page, if there is one: that of the same window whose token is its next_token."""
    targets = nodes.select("request_id", F.col("page_token").alias("next_token"), F.col("response_id").alias("succ"))
    return nodes.join(targets, ["request_id", "next_token"]).select("response_id", "succ")


def _with_content(walked: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the visited pages' recordings and what their bodies hold."""
    recorded = pages.select("response_id", "fetched_at", "query", "body")
    data = F.schema_of_variant(F.variant_get("v", "$.data", "variant"))
    return walked.join(recorded, "response_id").withColumns({
        "p": F.from_json("body", PAGE_SCHEMA), "v": F.try_parse_json("body"),
    }).select(
        "request_id", "page_seq", "response_id", "fetched_at", "query", "body",
        F.col("p.meta.next_token").alias("next_token"),
        (F.schema_of_variant("v").startswith("OBJECT") & F.coalesce(data.startswith("ARRAY"), F.lit(False))).alias("has_data"),
        F.coalesce(F.size("p.data"), F.lit(0)).cast("bigint").alias("posts"),
        F.col("p.data").alias("data"),
        F.col("p.includes.users").alias("users"),
        "succ",
    )


def walk(pages: DataFrame) -> DataFrame:
    """Pages visited by each window's cursor walk, with ``page_seq`` from 1.

    The walk starts at the NULL-token page and stops at a page without next token,
    at a token with no page, or at a token already used (a revisited page).
    Returns the visited nodes with their parsed body and successor. Only ids and tokens
    take part in the walk; bodies are joined to the pages that it reached.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    nodes = _nodes(pages).checkpoint(eager=True)
    succ = _successors(nodes).checkpoint(eager=True)
    jump = succ.select("response_id", F.col("succ").alias("ahead"))
    reached = nodes.where(F.col("page_token").isNull()).select("request_id", "response_id", F.lit(0).cast("bigint").alias("d"))
    count = reached.count()
    step = 1
    while True:
        further = reached.join(jump, "response_id").select(
            "request_id", F.col("ahead").alias("response_id"), (F.col("d") + F.lit(step)).alias("d")
        )
        reached = reached.unionByName(further).groupBy("request_id", "response_id").agg(F.min("d").alias("d")).checkpoint(eager=True)
        new_count = reached.count()
        if new_count == count:
            break
        count = new_count
        beyond = jump.select(F.col("response_id").alias("ahead"), F.col("ahead").alias("beyond"))
        jump = jump.join(beyond, "ahead").select("response_id", F.col("beyond").alias("ahead")).checkpoint(eager=True)
        step *= 2
    walked = reached.join(succ, "response_id", "left").select(
        "request_id", (F.col("d") + 1).cast("int").alias("page_seq"), "response_id", "succ")
    return _with_content(walked, pages)


def replay(visited: DataFrame) -> DataFrame:
    """Visited pages in walk order: request_id, page_seq, response_id, query, body."""
    return visited.select("request_id", "page_seq", "response_id", "query", "body")


def cursor_chains(pages: DataFrame, visited: DataFrame) -> DataFrame:
    """Per window: pages reached, how the walk ended, posts reached and recordings
    never reached."""
    # The last page is found by aggregation, not a window, so a long chain is
    # reduced map-side instead of being sorted in one task.
    per_window = visited.groupBy("request_id").agg(
        F.max(F.struct("page_seq", "has_data", "next_token", "succ")).alias("last"),
        F.sum("posts").alias("posts_reached"),
    ).select(
        "request_id", "posts_reached", F.col("last.page_seq").alias("pages_reached"),
        F.col("last.has_data").alias("has_data"), F.col("last.next_token").alias("next_token"),
        F.col("last.succ").alias("succ"),
    )
    reason = (
        F.when(~F.col("has_data"), F.lit("error"))
        .when(F.col("next_token").isNull(), F.lit("complete"))
        .when(F.col("succ").isNotNull(), F.lit("loop"))
        .otherwise(F.lit("dangling"))
    )
    totals = pages.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows"))
    ends = per_window.select("request_id", "pages_reached", reason.alias("end_reason"), "posts_reached")
    return totals.join(ends, "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("pages_reached"), F.lit(0)).cast("int").alias("pages_reached"),
        F.coalesce(F.col("end_reason"), F.lit("no_first_page")).alias("end_reason"),
        F.coalesce(F.col("posts_reached"), F.lit(0)).cast("bigint").alias("posts_reached"),
        (F.col("rows") - F.coalesce(F.col("pages_reached"), F.lit(0))).cast("bigint").alias("unreached"),
    )


def page_records(visited: DataFrame) -> DataFrame:
    """One typed row per post of every visited page."""
    post = F.col("post")
    return visited.select("request_id", "page_seq", F.explode("data").alias("post")).select(
        "request_id", "page_seq",
        post.id.alias("post_id"), post.author_id.alias("author_id"),
        post.conversation_id.alias("conversation_id"),
        iso_ntz(post.created_at, _API_TIME_SUFFIX).alias("created_at"),
        post.in_reply_to_user_id.alias("in_reply_to_user_id"), post.lang.alias("lang"), post.text.alias("text"),
        post.public_metrics.retweet_count.alias("retweet_count"),
        post.public_metrics.reply_count.alias("reply_count"),
        post.public_metrics.like_count.alias("like_count"),
        post.public_metrics.quote_count.alias("quote_count"),
    )


def users(visited: DataFrame) -> DataFrame:
    """One row per user id seen on visited pages: the latest sighting's fields and
    how many visited pages name the user."""
    sightings = visited.select(
        "response_id", "fetched_at", F.explode("users").alias("u")
    ).where(F.col("u.id").isNotNull())
    per_page = sightings.groupBy(F.col("u.id").alias("user_id"), "response_id").agg(
        F.max(F.struct("fetched_at", "response_id", "u")).alias("s")
    )
    return per_page.groupBy("user_id").agg(
        F.max("s").alias("s"), F.count(F.lit(1)).alias("pages_seen")
    ).select(
        "user_id", F.col("s.u.name").alias("name"), F.col("s.u.username").alias("username"),
        iso_ntz(F.col("s.u.created_at"), _API_TIME_SUFFIX).alias("created_at"), "pages_seen",
    )
