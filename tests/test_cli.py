"""The command line parses each job's options."""

from __future__ import annotations

import pytest

from cadenza.__main__ import parse


def test_parse_star_and_serving():
    args = parse(["star", "--profile", "lake", "--songs", "s", "--logs", "l", "--output", "o"])
    assert (args.command, args.profile, args.output) == ("star", "lake", "o")
    args = parse(["serving", "--csv", "c", "--output", "o"])
    assert args.buckets == 64
    with pytest.raises(SystemExit):
        parse(["star", "--profile", "mystery", "--songs", "s", "--logs", "l"])
