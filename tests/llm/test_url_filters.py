"""URL filters: a capture is judged by the lists as they stood at its fetch time."""

from payscope.llm.url_filters import judge_captures


def test_captures_meet_the_entries_of_their_time(spark):
    entries = [
        ("bad", "evil.example", "add", 10), ("bad", "evil.example", "remove", 20),
        ("bad", "evil.example", "add", 30), ("bad", "evil.example", "add", 30),
        ("ads", "a.evil.example", "add", 15), ("ads", "same.example", "add", 5),
        ("ads", "same.example", "remove", 5), (None, None, "add", 1), ("bad", "x.example", "add", None),
    ]
    pages = [
        (url, time)
        for url in ("http://EVIL.example/x", "https://u@a.evil.example:8080?q", "http://notevil.example",
                    "http://same.example", "http://x.example", "", "no url", None)
        for time in (9, 10, 19, 20, 30, 99, None)
    ]
    captures = [(i, url, time) for i, (url, time) in enumerate(pages)]
    found = judge_captures(
        spark.createDataFrame(captures, "page_id bigint, url string, fetched_at int"),
        spark.createDataFrame(entries, "list_name string, domain string, action string, dated int"),
    ).collect()
    assert len(found) == len(captures)
    for row in found:
        time, host, want = row["fetched_at"], row["host"] or "", []
        if time is not None and host.endswith("a.evil.example") and time >= 15:
            want.append("ads")
        if time is not None and f".{host}".endswith(".evil.example") and (10 <= time < 20 or time >= 30):
            want.append("bad")
        assert (row["lists"], row["blocked"]) == (want, bool(want)), row
