"""Filter pages by URL using explicit rules, falling back to host reputation. Uses only built-in Spark functions.

A host's reputation is the probability that its pages are bad, estimated from labelled pages by empirical Bayes.

The model is hierarchical: host rates vary around their registered domain, domains around their public suffix, and
suffixes around the global rate. Each node has a beta prior centred on a *leave-one-out* estimate of its parent's rate.
Each level's prior strength is estimated from the variance between siblings by the method of moments. A host with few
labels is therefore shrunk toward its domain's rate, while one with many is dominated by its own data.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    startswith,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

from bunkflow.operators.joins import join_small_table
from bunkflow.operators.summaries import create_literal_df
from bunkflow.sources.folders import materialize, materialize_with_metrics

# Prior strengths as page pseudo-counts. The default applies when there is too little data for an estimate.
WEAKEST_PRIOR = 1.0
DEFAULT_PRIOR = 10.0
STRONGEST_PRIOR = 100.0

_HOST_LEVELS = ("name", "domain", "suffix")

# Common multi-label public suffixes. The last label of a host is always treated as a suffix.
PUBLIC_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "net.au",
        "org.au",
        "co.jp",
        "ne.jp",
        "or.jp",
        "co.kr",
        "co.nz",
    ),
    *(
        "co.in",
        "co.za",
        "com.ar",
        "com.br",
        "com.cn",
        "com.hk",
        "com.mx",
        "com.sg",
        "com.tr",
        "com.tw",
        "com.ua",
    ),
    *("blogspot.com", "github.io"),
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS = r"^(\d+\.\d+\.\d+\.\d+|\[.*\])$"


def url_verdicts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Allow or block the `pages` in `source` using `url_rules`, falling back to reputation from `page_outcomes`."""
    pages = spark.read.parquet(f"{source}/pages.parquet")
    outcomes = spark.read.parquet(f"{source}/page_outcomes.parquet")
    rules = spark.read.parquet(f"{source}/url_rules.parquet")
    verdicts = evaluate_urls(pages, outcomes, rules)
    if target is None:
        return verdicts
    verdicts.write.parquet(target)
    return spark.read.parquet(target)


def evaluate_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame | Mapping[str, str],
    max_bad_rate: float = 0.25,
    public_suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Allow or block each page's `url` using the longest matching rule, falling back to host reputation.

    `rules` maps a rule such as `example.com/de/` to `allow` or `block`, or is a DataFrame with `rule` and `verdict`
    columns. A rule matches its host and all subdomains by path prefix. Ties on length resolve to `block`. A page with
    no matching rule is blocked if the lower credible bound on its host's bad-page rate, estimated from the labelled
    `outcomes`, exceeds `max_bad_rate`; see `compute_host_reputation`.

    Returns one row per input row: `page_id`, `host`, `path`, `rule` (null if none matches), `verdict`, and the host
    reputation columns. A null URL, or one without `://`, has an empty host and path, matches no rule, and is scored as
    an unknown host. Null and duplicate ids are passed through. Null rules and extra columns are ignored, and the
    output is empty if there are no pages.
    """
    url = col("url")
    parsed_urls = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    hosts = materialize(parsed_urls.select("host").distinct())
    reputation = compute_host_reputation(
        hosts, outcomes, public_suffixes=public_suffixes
    )
    host_lookup = materialize(
        reputation.join(_match_host_rules(hosts, rules), "host", "left")
    )

    best_match = array_max(
        F.filter("rules", lambda rule: startswith("path", rule["prefix"]))
    )
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return join_small_table(parsed_urls, host_lookup, "host").select(
        *parsed_urls.columns,
        best_match["rule"].alias("rule"),
        coalesce(best_match["verdict"], reputation_verdict).alias("verdict"),
        *reputation.drop("host").columns,
    )


def _match_host_rules(
    hosts: DataFrame, rules: DataFrame | Mapping[str, str]
) -> DataFrame:
    """Collect the `rules` for each `host` and its parent domains. Uses an equi-join to scale to large rule sets."""
    if isinstance(rules, Mapping):
        rules = create_literal_df(
            hosts.sparkSession, rules.items(), rule="string", verdict="string"
        )
    rule_host = substring_index("rule", "/", 1)
    rule = struct(
        length("rule"),
        "verdict",
        "rule",
        substr("rule", length(rule_host) + 1).alias("prefix"),
    )
    rules, metrics = materialize_with_metrics(
        rules.select("rule", "verdict")
        .dropna()
        .select(lower_ascii(rule_host).alias("parent"), rule.alias("rule")),
        labels=F.max(size(split("parent", r"\."))),
        odd_verdict=F.max(
            when(~col("rule.verdict").isin("allow", "block"), col("rule.verdict"))
        ),
    )
    if metrics["odd_verdict"] is not None:
        raise ValueError(
            f"a rule's verdict must be allow or block, not {metrics['odd_verdict']!r}"
        )
    parents = array(
        *(
            substring_index("host", ".", -count)
            for count in range(1, (metrics["labels"] or 1) + 1)
        )
    )
    host_parents = hosts.select(
        "host", explode(array_distinct(parents)).alias("parent")
    ).filter(col("parent") != "")
    return (
        join_small_table(host_parents, rules, "parent")
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )


def compute_host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    z: float = 1.645,
    public_suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Compute `domain`, `labelled_pages`, posterior mean `bad_rate` and `bad_rate_bound` for each row's `host`.

    `outcomes` has a `url` and a `bad` label. Every row is counted, except those missing a label or a host.
    `bad_rate_bound` is the Wilson lower bound at `z` standard deviations, which stays within [0, 1]. By default, the
    true rate exceeds it with a posterior probability of about 95%. A host without labels falls back to its domain's
    prior. If there are no labels at all, every rate is 0.5.
    """
    labelled = _with_host_hierarchy(
        outcomes.select(extract_host(col("url")).alias("host"), "bad").dropna(),
        public_suffixes,
    )
    bad = col("bad").cast("boolean").cast("double")
    by_host = labelled.filter(col("name") != "").groupBy(*_HOST_LEVELS)
    nodes = by_host.agg(F.sum(lit(1.0)).alias("n"), F.sum(bad).alias("bad"))

    levels = []
    for depth, level in enumerate(_HOST_LEVELS):
        nodes = materialize(nodes)
        parent_key = _HOST_LEVELS[depth + 1 :]
        strength = _estimate_prior_strength(nodes, parent_key)
        levels.append((level, nodes, strength))
        nodes = nodes.groupBy(*parent_key).agg(
            *(F.sum(_effective_count(c, strength)).alias(c) for c in ("n", "bad"))
        )
    totals = nodes.fillna(0).first()

    # `alpha / pages` is the estimated rate at the current hierarchy level, and `pages` is its effective sample size.
    estimates = _with_host_hierarchy(hosts.select("host"), public_suffixes)
    estimates = estimates.withColumns(
        {"alpha": lit(totals.bad + 0.5), "pages": lit(totals.n + 1.0)}
    )
    for level, nodes, strength in reversed(levels):
        estimates = join_small_table(
            estimates.drop("n", "bad"), nodes.select(level, "n", "bad"), level, "left"
        ).fillna(0.0)
        leave_one_out_pages = col("pages") - _effective_count("n", strength)
        prior_rate = (
            col("alpha") - _effective_count("bad", strength)
        ) / leave_one_out_pages
        prior_pages = (
            strength * leave_one_out_pages / (strength + leave_one_out_pages + 1)
        )
        estimates = estimates.withColumns(
            {
                "alpha": prior_rate * prior_pages + col("bad"),
                "pages": prior_pages + col("n"),
            }
        )

    rate = col("alpha") / col("pages")
    z2_over_n = z * z / (col("pages") + 1)
    lower_bound = (
        rate + z2_over_n / 2 - sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4))
    ) / (1 + z2_over_n)
    return estimates.select(
        "host",
        "domain",
        col("n").cast("bigint").alias("labelled_pages"),
        F.round(rate, 9).alias("bad_rate"),
        F.round(lower_bound, 9).alias("bad_rate_bound"),
    )


def _with_host_hierarchy(df: DataFrame, public_suffixes: Collection[str]) -> DataFrame:
    suffix, domain = suffix_and_domain(col("name"), public_suffixes)
    return df.withColumn("name", normalize_host(col("host"))).withColumns(
        {"domain": domain, "suffix": suffix}
    )


def _effective_count(count_column: str, strength: float) -> Column:
    """Scale a node's count to its effective contribution to its parent, which never exceeds `strength + 1`."""
    return col(count_column) * (strength + 1) / (strength + greatest("n", lit(1.0)))


def _estimate_prior_strength(nodes: DataFrame, parent_key: tuple[str, ...]) -> float:
    """Estimate the beta prior's strength (alpha + beta) from the overdispersion among sibling nodes.

    Within a sibling group, Pearson's chi-squared statistic exceeds its degrees of freedom by the intraclass correlation
    `1 / (strength + 1)` times a factor that depends only on the siblings' sample sizes. See Kleinman, "Proportions with
    extraneous variance" (1973).
    """
    n = col("n")
    bad = col("bad")
    rate = col("rate")
    dof = col("freedom")
    sibling_stats = nodes.groupBy(*parent_key).agg(
        (F.count("*") - 1).alias("freedom"),
        (F.sum(bad) / F.sum(n)).alias("rate"),
        (F.sum(bad * bad / n) - F.sum(bad) * F.sum(bad) / F.sum(n)).alias("squares"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("spread"),
    )
    informative_groups = sibling_stats.filter((dof > 0) & (rate > 0) & (rate < 1))
    chi_squared = col("squares") / (rate * (1 - rate))
    excess, size_factor = informative_groups.agg(
        F.sum(chi_squared - dof), F.sum(col("spread") - dof)
    ).first()
    if size_factor is None or size_factor < 1:
        return DEFAULT_PRIOR
    return (
        STRONGEST_PRIOR
        if excess <= 0
        else min(max(size_factor / excess - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`; empty if missing."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment; empty if there is no host."""
    return _extract_url_part(url, 2)


def lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER, _LOWER)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def suffix_and_domain(
    host: Column, public_suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> tuple[Column, Column]:
    """Return a host's longest public suffix and its registered domain (eTLD+1). An IP address is its own domain."""
    num_labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        is_public = substring_index(host, ".", -count).isin(
            [s for s in public_suffixes if s.count(".") + 1 == count]
        )
        num_labels = when(is_public, count).otherwise(num_labels)
    suffix, domain = (
        call_function("substring_index", host, lit("."), -num_labels - extra)
        for extra in (0, 1)
    )
    is_ip_address = host.rlike(_IP_ADDRESS)
    return when(is_ip_address, "").otherwise(suffix), when(
        is_ip_address, host
    ).otherwise(domain)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url.cast("string"), _HOST_AND_PATH, group), lit(""))
