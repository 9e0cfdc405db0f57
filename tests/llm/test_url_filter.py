"""All hosts and pages in these tests are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from firmmatch.llm import link_graph
from firmmatch.llm.link_graph import compute_host_reputations
from firmmatch.llm.queries import STANDARD_RULES, url_verdicts
from firmmatch.llm.url_filter import HostPolicy, Rule, extract_host_links, classify_urls
from firmmatch.session import temporary_settings
from tests.llm.texts import read_stored_rows, with_conflicting_columns
from tests.plans import get_final_plan
from tests.rows import assert_rows, frame, values


def pages(*rows: tuple):
    return frame("page_id long, url string, html string", rows)


def rule_table(rules):
    rules_df = frame("verdict string, host string, path string", rules)
    return rules_df.selectExpr("*", "0 AS domain", "0 AS prefix", "0 AS rule")


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/page">more</a>' for host in hosts)


def compute_page_rank(
    adjacency: np.ndarray, seeds: np.ndarray, damping: float
) -> np.ndarray:
    """Compute personalized PageRank by power iteration; dangling nodes teleport to the seeds."""
    restart = seeds / seeds.sum()
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), restart
    )
    ranks = restart
    for _ in range(200):
        ranks = (1 - damping) * restart + damping * ranks @ transitions
    return ranks * seeds.sum()


def test_host_reputations_match_page_rank_on_graph_with_hubs(
    spark, monkeypatch, assert_native
):
    rng, num_hosts = random.Random(0), 120
    edges = [(rng.randrange(90), rng.randrange(num_hosts)) for _ in range(200)]
    edges += [(0, n) for n in range(100)] + [(n, 1) for n in range(20, 90)] + edges[:30]
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)
    seeds = np.zeros((2, num_hosts))
    seeds[0, [0, 5, 119]], seeds[1, [1, 5, 100]] = (1, 0.5, 1), (1, 0.25, 1)

    monkeypatch.setattr(link_graph, "_EDGES_PER_PART", 16)
    result = compute_host_reputations(
        frame("source int, target int", edges),
        frame(
            "host int, trust double, distrust double",
            zip(range(num_hosts), *seeds.tolist()),
        ),
        damping=0.4,
        tolerance=1e-4,
    )
    actual = np.zeros((2, num_hosts))
    for host, *scores in values(result):
        actual[:, host] = scores
    assert actual[0] == pytest.approx(
        compute_page_rank(adjacency, seeds[0], 0.4), abs=2e-4
    )
    assert actual[1] == pytest.approx(
        compute_page_rank(adjacency.T, seeds[1], 0.4), abs=2e-4
    )
    assert_native(result)


def test_iteration_shuffles_contributions_but_not_bucketed_edges(spark):
    links_df = frame("source int, target int", [(n, n // 2) for n in range(50)])
    _, edges_df = link_graph._edges(links_df)
    contributions_df = frame(
        "lane string, share double",
        [(*join_key, 1.0) for join_key in values(edges_df, "lane")],
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(edges_df.join(contributions_df, "lane"))
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_rule_table_applies_longest_matching_rule(spark, assert_native):
    rng = random.Random(0)

    def generate_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(
            rng.choices("xy𠀀", k=rng.randint(0, max_path_chars))
        )

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (
                len(rule.host + rule.path),
                rule.verdict,
                len(rule.host),
                rule.host + rule.path,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return max(matches)[1::2] if matches else (None, None)

    rules = [
        Rule(rng.choice(["allow", "block"]), *generate_host_and_path(3, 3))
        for _ in range(150)
    ]
    url_parts = [generate_host_and_path(5, 4) for _ in range(400)] + [
        ("c", "/x"),
        ("a", ""),
    ]
    pages_df = pages(
        *((n, f"http://{host}{path}", None) for n, (host, path) in enumerate(url_parts))
    )
    classified_df = classify_urls(pages_df, rule_table(rules))
    expected = [(n, *find_longest_match(*parts)) for n, parts in enumerate(url_parts)]
    assert_rows(
        classified_df, expected, "page_id", "if(rule IS NULL, NULL, verdict)", "rule"
    )
    assert_native(classified_df)


def test_empty_and_invalid_rule_tables(spark):
    pages_df = pages((1, "http://a/", None))
    assert_rows(
        classify_urls(pages_df, rule_table([])), [(None, "allow")], "rule", "verdict"
    )
    with pytest.raises(ValueError, match="2 rules lack"):
        classify_urls(
            pages_df,
            rule_table([("block", None, ""), (None, "a", ""), ("block", "a", None)]),
        )


def test_falls_back_to_link_reputation_when_no_rule_matches(spark):
    html_by_host = {
        "library.test": make_html_links("blog.test"),
        "blog.test": make_html_links("spam.test"),
        "farm.test": make_html_links("www.casino.test"),
        "doorway.test": make_html_links("farm.test"),
        "spam.test": make_html_links("victim.test"),
        "victim.test": "",
        "climber.test": make_html_links("library.test", "spam.test"),
        "careful.test": '<a rel="ugc nofollow" href="http://spam.test/">seen in a comment</a>',
    }
    rules = [Rule("block", "casino.test"), Rule("block", "spam.test")]
    rules += [Rule("allow", "library.test")]
    page_rows = [(0, f"http://{host}/", html) for host, html in html_by_host.items()]
    verdicts = dict(values(classify_urls(pages(*page_rows), rules), "host", "verdict"))
    blocked_hosts = {"farm.test", "doorway.test", "spam.test", "climber.test"}
    assert verdicts == {
        host: "block" if host in blocked_hosts else "allow" for host in html_by_host
    }


def test_extracts_only_cross_host_links(spark):
    html = """<A class=x HREF = 'HTTP://One.test/a'> <a\nhref=//two.test> <a href="/local">
        <a href="https://own.test/"> <a data-href="http://no.test"> <img src="http://no.test">
        <abbr href="http://no.test"> <a href="mailto:a@no.test"> <a href="//one.test?q">"""
    links_df = extract_host_links(pages((1, "http://OWN.test", html), (2, None, html)))
    assert_rows(links_df, [("own.test", "one.test"), ("own.test", "two.test")])


def test_query_matches_baseline_without_python_udfs(spark, tables, assert_native):
    rows, counts = [], Counter()
    for page in read_stored_rows(tables, "pages"):
        assert "//" not in page["html"]
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in STANDARD_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        rule, verdict = max(
            matches, key=lambda match: len(match[0]), default=(None, None)
        )
        rows.append((page["page_id"], host.lower(), path, rule, verdict))
        counts.update([(host.lower(), verdict), host.lower()])

    def get_host_verdict(host: str) -> str:
        num_blocked = counts[host, "block"]
        num_allowed = counts[host, "allow"]
        return (
            "block"
            if 20 * num_blocked >= counts[host] and 3 * num_blocked > 7 * num_allowed
            else "allow"
        )

    result = url_verdicts(spark, tables)
    expected = [(*row[:4], row[4] or get_host_verdict(row[1])) for row in rows]
    assert_rows(result, expected, "page_id", "host", "path", "rule", "verdict")
    assert_native(result)


@pytest.mark.parametrize("given_as", [list, rule_table])
def test_edge_case_rows(spark, given_as):
    rules = [
        *(
            Rule("allow", "org", "/"),
            Rule("block", "bad.org"),
            Rule("allow", "bad.org", "/ok"),
        ),
        *(Rule("allow", "tie.net", "/"), Rule("block", "net", "/tied")),
    ]
    long_html = "<a name=x>text " * 100_000 + make_html_links("bad.org")
    cases = [
        *(
            (None, None, ("", "", None, "allow")),
            ("bad.org/", "", ("", "", None, "allow")),
        ),
        *[("http://x.org", None, ("x.org", "", None, "allow"))] * 2,
        ("a://Ä.NOTBAD.org/A?b#c", None, ("Ä.notbad.org", "/A", "org/", "allow")),
        ("://bad.org#/ok", None, ("bad.org", "", "bad.org", "block")),
        (
            "x://a.bad.org/ok/http://b",
            None,
            ("a.bad.org", "/ok/http://b", "bad.org/ok", "allow"),
        ),
        ("http://tie.net/tied\n", None, ("tie.net", "/tied\n", "net/tied", "block")),
        ("http://long.test:80?/", long_html, ("long.test:80", "", None, "block")),
    ]
    pages_df = with_conflicting_columns(
        pages(*((None, url, html) for url, html, _ in cases))
    )
    classified_df = classify_urls(pages_df, given_as(rules), HostPolicy(damping=0.5))
    assert_rows(
        classified_df, [case[2] for case in cases], "host", "path", "rule", "verdict"
    )


def test_empty_tables_and_invalid_rules(spark):
    assert classify_urls(pages(), STANDARD_RULES).isEmpty()
    assert values(classify_urls(pages((1, "http://a/", None)), []), "verdict") == [
        ("allow",)
    ]
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages(), [Rule("deny", "a.test")])
