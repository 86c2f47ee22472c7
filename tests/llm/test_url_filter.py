import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import url_filter
from playledger.llm.jobs import SITE_POLICY
from tests.llm.corpus import by_id


def as_expression(glob):
    def translate(token):
        return {"*": "[^/]*", "?": "[^/]"}.get(token) or (
            ".*" if token[0] == "*" else re.escape(token[-1])
        )

    return re.compile(
        "".join(map(translate, re.findall(r"\*+|\\.|.", glob))), re.DOTALL
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab/é*?\\", max_size=6), max_size=30),
    st.lists(st.text("ab/é*", max_size=7), min_size=1, max_size=20),
    st.integers(0, 130),
)
def test_glob_automaton_matches_reference_regexes(globs, texts, padding):
    globs = ["z" * padding, *globs]
    regexes = list(map(as_expression, globs))
    expected = [
        next(
            (i for i, regex in enumerate(regexes) if regex.fullmatch(text)), len(globs)
        )
        for text in texts
    ]
    assert (
        url_filter.GlobAutomaton(globs)
        .first_matches([text.encode() for text in texts])
        .tolist()
        == expected
    )


def test_glob_can_span_multiple_machine_words():
    long_literal = "ab" * 100
    texts = [f"x{long_literal}y".encode(), f"x{long_literal[:-1]}y".encode()]
    assert url_filter.GlobAutomaton([f"*{long_literal}?"]).first_matches(
        texts
    ).tolist() == [0, 1]


def test_rejects_rules_exceeding_max_states():
    with pytest.raises(ValueError, match="states"):
        url_filter.GlobAutomaton(["a" * url_filter.MAX_STATES])


def test_applies_longest_site_rule_then_falls_back_to_wildcards(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?a=/b#c",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/17", "example.org", "/EN/17", "org/", "allow"),
        (
            "http://counterexample.org/es/",
            "counterexample.org",
            "/es/",
            "org/",
            "allow",
        ),
        ("http://casino.org/", "casino.org", "/", "org/", "allow"),
        ("http://casino.org", "casino.org", "", "gambling", "block"),
        ("ftp://com/de/" + "x" * 5000, "com", "/de/" + "x" * 5000, "com/de/", "block"),
        ("http://a.net/b.com/de/casino", "a.net", "/b.com/de/casino", None, "allow"),
        ("http://É.net?to=http://a.com/de/", "É.net", "", None, "allow"),
        (
            "http://a.net/x\n/setup.exe#top",
            "a.net",
            "/x\n/setup.exe",
            "download",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = spark.createDataFrame(
        [(i, case[0]) for i, case in enumerate(cases)], "page_id bigint, url string"
    )
    classified_df = url_filter.classify_urls(
        pages_df,
        [*url_filter.build_site_rules(SITE_POLICY), *url_filter.BLOCKLIST_RULES],
    )
    assert [tuple(row[1:]) for row in by_id(classified_df, "page_id")] == cases
    assert {
        row.verdict
        for row in url_filter.classify_urls(pages_df, [], otherwise="block").collect()
    } == {"block"}
