"""Address rules and the targets of a mix against plain versions, on made-up rows."""

from __future__ import annotations

import random

import pytest

from cadenza.llm import mixing, url_filter


def plain_verdict(url, listed):
    rest = (url or "").partition("://")[2]
    host_end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:host_end])
    path = rest[host_end:].partition("?")[0].partition("#")[0]
    fitting = []
    for address, verdict in listed:
        rule_host, slash, rule_path = address.partition("/")
        if host and ("." + host).endswith("." + rule_host) and path.startswith(slash + rule_path):
            fitting.append((len(address), verdict, address))
    _, verdict, rule = max(fitting, default=(0, "allow", None))
    return host, path, rule, verdict


def test_random_addresses_equal_plain_version(spark):
    draw = random.Random(11)

    def host():
        return ".".join(draw.choice(["a", "b", "Bb", "org", "com", "é"]) for _ in range(draw.randrange(1, 5)))

    def path():
        return "".join(draw.choice(["/", "/x", "/xy", "x", "?q=/x", "#f", "://", "%2F", " "])
                       for _ in range(draw.randrange(4)))

    listed = {f"{host().lower()}/{draw.choice(['', 'x', 'xy', 'x/', 'x/x'])}": draw.choice(["allow", "block"])
              for _ in range(60)}
    urls = [draw.choice(["http://", "://", "x://", "", "http:/"]) + host() + path() for _ in range(1500)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, None, "", "http://"])],
                                  "page_id long, url string")
    rules = spark.createDataFrame(list(listed.items()), "address string, verdict string")
    found = url_filter.judge_urls(pages, rules).collect()
    assert len(found) == len(urls) + 3
    for row in found:
        assert (row.host, row.path, row.rule, row.verdict) == plain_verdict(row.url, listed.items()), row.url
    assert len({row.rule for row in found}) > 10
    assert url_filter.judge_urls(pages.limit(0), rules).collect() == []


@pytest.mark.parametrize("seed", range(40))
def test_targets_fill_up_to_their_limits(seed):
    """Every source gets the same multiple of its weight, unless three times its size is less."""
    draw = random.Random(seed)
    sizes = {name: draw.choice([0, 1, 7, draw.randrange(10_000)])
             for name in [None, *map(str, range(draw.randrange(9)))]}
    sources = [mixing.Source(name, size) for name, size in sizes.items()]
    mixing.set_targets(sources, (5.0, 2.0, 1.0), 3)

    ordered = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(ordered)}
    low, high = 0.0, 3.0 * sum(sizes.values()) + 1
    for _ in range(200):
        level = (low + high) / 2
        filled = sum(min(3 * sizes[name], level * weights[name]) for name in sizes)
        low, high = (level, high) if filled < sum(sizes.values()) else (low, level)
    expected = {name: min(3 * sizes[name], high * weights[name]) for name in sizes}
    assert {s.name: s.target for s in sources} == pytest.approx(expected, abs=1e-6)
