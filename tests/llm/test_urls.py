"""Tests for URL filtering and host reputation. All hosts and labels are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from bunkflow.llm.urls import compute_host_reputation, evaluate_urls
from tests.comparing import to_multiset, to_records, to_tuples
from tests.llm.corpus import create_df, uses_python_udf, with_conflicting_columns

PAGES = "page_id bigint, url string"
OUTCOMES = "url string, bad boolean"
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
VERDICT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def brute_force_match_rule(url, rules) -> tuple:
    _, scheme_separator, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path

    def matches_url(rule):
        host_suffix, slash, path_prefix = rule.partition("/")
        return (
            scheme_separator
            and f".{host}".endswith(f".{host_suffix}")
            and path.startswith(slash + path_prefix)
        )

    rule = max(
        filter(matches_url, rules),
        key=lambda rule: (len(rule), rules[rule]),
        default=None,
    )
    return host, path, rule, rules.get(rule, "allow")


def test_longest_matching_rule_determines_verdict(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "x://net",
        "x://net/",
        "x://a.NET?/",
        "x://Example.Net/en/a?b#c",
    ]
    urls += [
        "x://example.net/EN/",
        "x://badexample.net/en/",
        "x://É.org/fr/\n",
        "x://example.com/de",
        "x://.net/",
    ]
    urls += [
        "a://b://example.net/",
        "x://me@example.net:80/en/",
        "x://example.net./",
        "x://a.org#/fr/",
        "x://b.io/c/",
    ]
    urls += ["x://" + "a." * 50_000 + "example.com/de/" + "p" * 100_000]
    rows = [*enumerate(urls), (None, urls[7]), (7, urls[7])]
    rules = URL_RULES | {"b.io/": "allow", "io/c/": "block"}
    verdicts_df = evaluate_urls(
        with_conflicting_columns(create_df(spark, rows, PAGES)),
        create_df(spark, [], OUTCOMES),
        rules,
    )
    assert to_multiset(verdicts_df.select(VERDICT_COLUMNS)) == to_multiset(
        [(n, *brute_force_match_rule(url, rules)) for n, url in rows]
    )
    assert not uses_python_udf(verdicts_df)


def test_blocks_hosts_by_host_or_domain_reputation(spark):
    host_counts = {f"good{n}.example.com": (1, 40) for n in range(12)} | {
        f"site{n}.org": (0, 20) for n in range(6)
    }
    host_counts |= {f"s{n}.farm.co.uk": (18, 20) for n in range(6)} | {
        f"s{n}.fine.co.uk": (0, 20) for n in range(3)
    }
    host_counts |= {
        "huge.example.com": (9000, 10_000),
        "unlucky.example.com": (1, 1),
        "10.0.0.1": (30, 30),
    }
    outcomes = [
        (f"http://{host}/{n}", n < n_bad)
        for host, (n_bad, n_pages) in host_counts.items()
        for n in range(n_pages)
    ]
    outcomes += [(None, True), ("http://good0.example.com/", None)] * 50
    expected = {
        "huge.example.com": "block",
        "user@HUGE.example.com:8080": "block",
        "unlucky.example.com": "allow",
        "new.example.com": "allow",
        "new.farm.co.uk": "block",
        "new.fine.co.uk": "allow",
        "s0.farm.co.uk/pardoned": "allow",
        "10.0.0.1": "block",
        "10.9.0.1": "allow",
        "unheard.of": "allow",
    }
    pages_df = create_df(
        spark, [(n, f"https://{host}") for n, host in enumerate(expected)], PAGES
    )
    rules_df = create_df(
        spark,
        [("farm.co.uk/pardon", "allow"), (None, "block")],
        "rule string, verdict string",
    )
    verdicts_df = evaluate_urls(
        pages_df, create_df(spark, outcomes, OUTCOMES), rules_df
    ).select("page_id", "verdict")
    assert (
        dict(
            zip(
                expected,
                (verdict for _, verdict in sorted(to_tuples(verdicts_df))),
                strict=True,
            )
        )
        == expected
    )


def test_shrinkage_reduces_mse_and_lower_bound_has_expected_coverage(spark):
    rng, true_rates, outcomes = random.Random(10), {}, []
    for domain in range(60):
        domain_rate = rng.betavariate(1.5, 4)
        for host in (f"h{n}.d{domain}.com" for n in range(8)):
            true_rates[host] = rng.betavariate(20 * domain_rate, 20 * (1 - domain_rate))
            outcomes += [
                (f"http://{host}/", rng.random() < true_rates[host])
                for _ in range(rng.randint(1, 15))
            ]
    hosts_df = create_df(spark, [(host,) for host in true_rates], "host string")
    estimates = to_records(
        compute_host_reputation(hosts_df, create_df(spark, outcomes, OUTCOMES))
    )
    raw_rates = {
        host: np.mean([is_bad for url, is_bad in outcomes if url == f"http://{host}/"])
        for host in true_rates
    }
    mse = np.mean(
        [(row["bad_rate"] - true_rates[row["host"]]) ** 2 for row in estimates]
    )
    assert mse < 0.3 * np.mean(
        [(raw_rates[host] - true_rates[host]) ** 2 for host in true_rates]
    )
    assert (
        0.88
        < np.mean(
            [row["bad_rate_bound"] <= true_rates[row["host"]] for row in estimates]
        )
        < 0.99
    )


def compute_reference_posteriors(
    host_counts: dict[tuple, tuple[int, int]],
) -> dict[tuple, tuple[float, float]]:
    """Return the posterior mean and effective sample size per (suffix, domain, host), given (bad, total) page counts."""
    levels, nodes = [], {
        path: np.array(counts, float) for path, counts in host_counts.items()
    }
    while () not in nodes:
        counts_by_parent, excess_chi2, dispersion_scale = defaultdict(list), 0, 0
        for path, counts in nodes.items():
            counts_by_parent[path[:-1]].append(counts)
        for n_bad, n in (
            np.array(siblings).T
            for siblings in counts_by_parent.values()
            if len(siblings) > 1
        ):
            if 0 < (rate := n_bad.sum() / n.sum()) < 1:
                excess_chi2 += (
                    (n_bad - n * rate) ** 2 / (n * rate * (1 - rate))
                ).sum() - (len(n) - 1)
                dispersion_scale += n.sum() - (n * n).sum() / n.sum() - (len(n) - 1)
        prior_strength = (
            100
            if excess_chi2 <= 0
            else np.clip(dispersion_scale / excess_chi2 - 1, 1, 100)
        )
        effective_counts = {
            path: counts * (prior_strength + 1) / (prior_strength + counts[1])
            for path, counts in nodes.items()
        }
        levels.append((nodes, effective_counts, prior_strength))
        nodes = {
            parent: sum(
                counts
                for path, counts in effective_counts.items()
                if path[:-1] == parent
            )
            for parent in counts_by_parent
        }
    posteriors = {(): nodes[()] + [0.5, 1]}
    for nodes, effective_counts, prior_strength in reversed(levels):
        for path, counts in nodes.items():
            leave_one_out = posteriors[path[:-1]] - effective_counts[path]
            posteriors[path] = (
                leave_one_out * prior_strength / (prior_strength + leave_one_out[1] + 1)
                + counts
            )
    return {
        path: (posteriors[path][0] / posteriors[path][1], posteriors[path][1])
        for path in host_counts
    }


def test_posterior_matches_reference_and_predicts_held_out_pages(spark):
    rng, host_counts, held_out = random.Random(11), {}, []
    for suffix, domain in product(("com", "org", "io"), range(15)):
        domain_rate = rng.betavariate(1.5, 2 if suffix == "io" else 8)
        for path in ((suffix, f"d{domain}", f"h{n}") for n in range(rng.randint(1, 7))):
            true_rate, n_pages = rng.betavariate(
                20 * domain_rate, 20 * (1 - domain_rate)
            ), rng.randint(1, 20)
            host_counts[path] = (
                sum(rng.random() < true_rate for _ in range(n_pages)),
                n_pages,
            )
            held_out += [
                (".".join(path[::-1]), rng.random() < true_rate) for _ in range(20)
            ]
    outcomes = [
        (f"x://{'.'.join(path[::-1])}", n < n_bad)
        for path, (n_bad, n_pages) in host_counts.items()
        for n in range(n_pages)
    ]
    pages_df = create_df(
        spark, [(n, f"x://{host}") for n, (host, _) in enumerate(held_out)], PAGES
    )
    rows_by_host = {
        row["host"]: row
        for row in to_records(
            evaluate_urls(pages_df, create_df(spark, outcomes, OUTCOMES), {})
        )
    }

    for path, (rate, effective_size) in compute_reference_posteriors(
        host_counts
    ).items():
        actual = rows_by_host[".".join(path[::-1])]
        bound = actual["bad_rate_bound"]
        assert actual["bad_rate"] == pytest.approx(rate)
        assert rate - bound == pytest.approx(
            1.645 * np.sqrt(bound * (1 - bound) / (effective_size + 1)), rel=1e-5
        )
    blocked, allowed = (
        [is_bad for host, is_bad in held_out if rows_by_host[host]["verdict"] == v]
        for v in ("block", "allow")
    )
    assert (
        len(blocked) > len(held_out) / 10
        and np.mean(blocked) > 0.5
        and np.mean(allowed) < 0.2
    )


def test_handles_empty_input_and_rejects_unknown_verdict(spark):
    pages_df = create_df(spark, [], PAGES)
    outcomes_df = create_df(spark, [], OUTCOMES)
    assert to_tuples(evaluate_urls(pages_df, outcomes_df, {})) == []
    with pytest.raises(ValueError, match="deny"):
        evaluate_urls(pages_df, outcomes_df, {"net/": "deny"})
