"""URL filtering with a manual allowlist/blocklist and association rules mined from labelled URLs.

Everything runs in the JVM. FP-growth generates candidate itemsets of URL tokens associated with a verdict, and a
level-wise (Apriori-style) search covers URLs with too many tokens for FP-growth. Itemsets with enough support and
confidence become rules, which are matched to URLs through an inverted index.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchback.functions.sql import double, alias_columns
from switchback.llm.columns import ascii_lower, join_lookup, with_struct_fields
from switchback.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.002
MIN_URLS = 5
MIN_CONFIDENCE = 0.95
MAX_RULE_TOKENS = 3
BASKET_TOKENS = 10

_VERDICT_ITEM = "verdict:"
_URL_KEY = ["url_a", "url_b"]


class ListedRule(NamedTuple):
    """A manual rule that applies `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if null or without `://`."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`. Empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct host, path and query tokens, each prefixed with its URL part, such as `host:casino`."""

    def tokenize_part(part: str, group: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{part}:"), token))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def match_listed_rule(url: Column, listed_rules: Sequence[ListedRule]) -> Column:
    """Return a struct of `rule` (host and path) and `verdict` for the longest matching rule, or null if none match."""
    rule_structs = [
        F.struct(
            *alias_columns(
                **{field: F.lit(value) for field, value in rule._asdict().items()}
            )
        )
        for rule in sorted(listed_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    rules = F.array(*rule_structs).cast(
        "ARRAY<STRUCT<verdict: STRING, host: STRING, path: STRING>>"
    )

    def find_longest_match(parts: Column) -> Column:
        def matches_url(rule: Column) -> Column:
            return parts["host"].endswith(F.concat(F.lit("."), rule["host"])) & parts[
                "path"
            ].startswith(rule["path"])

        def to_result(rule: Column) -> Column:
            return F.struct(
                *alias_columns(
                    rule=F.concat(rule["host"], rule["path"]), verdict=rule["verdict"]
                )
            )

        return F.get(F.transform(F.filter(rules, matches_url), to_result), 0)

    # Bind the parts as a lambda argument so that the URL is parsed once instead of once per rule.
    parts = F.struct(
        *alias_columns(host=F.concat(F.lit("."), url_host(url)), path=url_path(url))
    )
    return F.transform(F.array(parts), find_longest_match)[0]


def mine_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = MIN_SUPPORT,
    min_urls: int = MIN_URLS,
    min_confidence: float = MIN_CONFIDENCE,
    max_rule_tokens: int = MAX_RULE_TOKENS,
    basket_tokens: int = BASKET_TOKENS,
) -> DataFrame:
    """Mine association rules (`tokens`, `verdict`, `support`, `confidence`) from a table of `url` and `verdict`.

    Support is the fraction of all labelled URLs that have a rule's tokens and verdict; there must also be at least
    `min_urls` of them. Confidence is their fraction of the URLs with those tokens. A rule is pruned if a rule with
    a subset of its tokens has the same verdict. Rows are deduplicated, and rows with a null are dropped.

    FP-growth enumerates every subset of a frequent basket, so it receives only each URL's `basket_tokens` most
    predictive frequent tokens. URLs with more are covered by a level-wise search over all their tokens.
    `basket_tokens` therefore only splits the work between the two searches and does not affect the result.
    """
    examples_df = labelled_urls.select("url", "verdict").dropna().distinct()
    examples_df = materialize(
        examples_df.select("*", url_tokens(F.col("url")).alias("url_tokens")),
        "labelled-urls",
    )
    n_examples = examples_df.count()
    if n_examples < max(min_urls, 1):
        return examples_df.limit(0).selectExpr(
            "url_tokens AS tokens", "verdict", "0D AS support", "0D AS confidence"
        )
    min_support = max(min_support, (min_urls - 0.5) / n_examples)

    baskets_df = materialize(
        _build_baskets(examples_df, min_support * n_examples, basket_tokens),
        "url-baskets",
    )
    fp_growth = FPGrowth(minSupport=min_support, minConfidence=min_confidence)
    fp_growth.setNumPartitions(
        int(examples_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    candidates_df = (
        fp_growth.fit(baskets_df)
        .associationRules.filter(f"startswith(consequent[0], '{_VERDICT_ITEM}')")
        .filter(f"size(antecedent) <= {max_rule_tokens}")
        .selectExpr(
            "antecedent AS tokens",
            f"substr(consequent[0], {len(_VERDICT_ITEM) + 1}) AS verdict",
        )
    )
    basket_counts_df = materialize(
        baskets_df.groupBy("url_tokens", *alias_columns(label="verdict")).count(),
        "distinct-url-baskets",
    )
    predicates = (
        f"n / {n_examples} >= {double(min_support)}",
        f"n / total >= {double(min_confidence)}",
    )
    for level_rules_df in _mine_long_basket_rules(
        basket_counts_df, basket_tokens, max_rule_tokens, *predicates
    ):
        candidates_df = candidates_df.unionByName(level_rules_df)
    # Deduplicate: both searches may find the same rule with its tokens in a different order.
    candidates_df = candidates_df.groupBy(F.sort_array("tokens"), "verdict").agg(
        *alias_columns(tokens="max(tokens)")
    )
    candidates_df = materialize(
        candidates_df.select("tokens", "verdict"), "proposed-url-rules"
    )
    n_correct = "sum(IF(label = verdict, count, 0))"
    metrics_df = (
        _join_matching_rules(_repartition_baskets(basket_counts_df), candidates_df)
        .groupBy("tokens", "verdict")
        .agg(
            *alias_columns(
                support=f"{n_correct} / {n_examples}",
                confidence=f"{n_correct} / sum(count)",
            )
        )
    )
    valid_df = metrics_df.filter(
        f"support >= {double(min_support)} AND confidence >= {double(min_confidence)}"
    )
    valid_df = materialize(valid_df, "sound-url-rules")
    redundant_df = (
        _join_matching_rules(
            valid_df.selectExpr("tokens AS url_tokens", "verdict AS label"), valid_df
        )
        .filter("label = verdict AND size(tokens) < size(url_tokens)")
        .selectExpr("url_tokens AS tokens", "verdict")
    )
    return materialize(
        valid_df.join(redundant_df, ["tokens", "verdict"], "left_anti"), "url-rules"
    )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    listed_rules: Sequence[ListedRule] = (),
    *,
    default: str = ALLOW,
    url: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence` to each page.

    The longest match in `listed_rules` takes precedence and is reported in `rule`; ties go to the first listed.
    Otherwise the highest-confidence match in `mined_rules` applies, with ties broken by higher support and then
    "block" over "allow". Its tokens are reported in `mined_rule`. Unmatched pages, such as those with a null or
    malformed URL, get `default`.

    `listed_rules` is inlined as an expression, so it is suitable for up to a few hundred rules.
    """
    url_col = F.col(url)
    join_key = {
        name: F.xxhash64(F.lit(seed), url_col) for seed, name in enumerate(_URL_KEY)
    }
    listed_match = match_listed_rule(url_col, listed_rules)
    unlisted_df = pages.filter(listed_match.isNull()).select(
        *alias_columns(**join_key, url_tokens=url_tokens(url_col))
    )
    best_rule_expr = "max(struct(confidence, support, verdict, array_join(array_sort(tokens), ' ') AS tokens))"
    verdicts_df = (
        _join_matching_rules(unlisted_df, mined_rules)
        .groupBy(*_URL_KEY)
        .agg(*alias_columns(best=best_rule_expr))
        .select(*_URL_KEY, "best.*")
    )
    joined_df, match_col = join_lookup(
        pages, join_key, materialize(verdicts_df, "url-verdicts")
    )
    result = alias_columns(
        host=url_host(url_col),
        path=url_path(url_col),
        rule=listed_match["rule"],
        verdict=F.coalesce(
            listed_match["verdict"], F.col(match_col)["verdict"], F.lit(default)
        ),
        mined_rule=F.col(match_col)["tokens"],
        confidence=F.col(match_col)["confidence"],
    )
    return with_struct_fields(joined_df, F.struct(*result)).drop(match_col)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)([^#]*)", group
    )


def _build_baskets(
    examples_df: DataFrame, min_urls: float, basket_tokens: int
) -> DataFrame:
    """Return each example's `verdict`, frequent `url_tokens` and `items` (most predictive tokens plus the verdict)."""
    postings_df = examples_df.selectExpr(
        "xxhash64(url) AS example", "verdict", "explode(url_tokens) AS token"
    )
    token_stats_df = (
        postings_df.groupBy("token", "verdict")
        .agg(*alias_columns(n="count(*)"))
        .groupBy("token")
        .agg(*alias_columns(n="max(n)", leaning="max(n) / sum(n)"))
        .filter(f"n >= {double(min_urls)}")
    )
    items_expr = f"array_append(slice(url_tokens, 1, {basket_tokens}), '{_VERDICT_ITEM}' || verdict)"
    return (
        postings_df.join(materialize(token_stats_df, "frequent-url-tokens"), "token")
        .groupBy("example", "verdict")
        .agg(
            *alias_columns(
                url_tokens="sort_array(collect_list(struct(leaning, n, token)), false).token"
            )
        )
        .selectExpr("verdict", "url_tokens", f"{items_expr} AS items")
    )


def _mine_long_basket_rules(
    baskets_df: DataFrame,
    basket_tokens: int,
    max_rule_tokens: int,
    is_frequent: str,
    is_confident: str,
) -> Iterator[DataFrame]:
    """For each itemset size, yield the rules contained in a basket with more than `basket_tokens` tokens.

    Both predicates are SQL over `total`, the number of URLs with an itemset, and `n`, the number of those with a
    given verdict. An itemset is extended only while it is frequent but not yet confident for some verdict;
    otherwise every superset is infrequent or redundant. All baskets use the same token order, so each itemset is
    generated once.
    """
    is_long = f"size(url_tokens) > {basket_tokens}"
    if baskets_df.filter(is_long).isEmpty():
        return
    initial_cols = alias_columns(
        is_long=is_long, tokens="CAST(array() AS ARRAY<STRING>)", rest="url_tokens"
    )
    next_level_cols = alias_columns(
        tokens="array_append(tokens, token)", rest="slice(rest, place + 2, size(rest))"
    )
    itemsets_df = _repartition_baskets(baskets_df).select(
        "label", "count", *initial_cols
    )
    for _ in range(max_rule_tokens):
        itemsets_df = itemsets_df.selectExpr(
            "*", "posexplode(rest) AS (place, token)"
        ).select("label", "count", "is_long", *next_level_cols)
        counts_df = (
            itemsets_df.groupBy("tokens", *alias_columns(verdict="label"))
            .agg(*alias_columns(n="sum(count)", is_long="bool_or(is_long)"))
            .groupBy("tokens")
            .agg(
                *alias_columns(
                    total="sum(n)", verdicts="collect_list(struct(verdict, n, is_long))"
                )
            )
            .selectExpr("tokens", "total", "inline(verdicts)")
        )
        frequent_df = materialize(
            counts_df.filter(f"is_long AND {is_frequent}"), "frequent-url-combinations"
        )
        yield frequent_df.filter(is_confident).select("tokens", "verdict")
        itemsets_df = itemsets_df.join(
            frequent_df.filter(f"NOT ({is_confident})").select("tokens"),
            "tokens",
            "left_semi",
        )


def _repartition_baskets(baskets_df: DataFrame) -> DataFrame:
    """Repartition explicitly: baskets are small but expensive to process, so Spark would use too few tasks."""
    return baskets_df.repartition(
        int(baskets_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "url_tokens",
    )


def _join_matching_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each row to every rule whose `tokens` are a subset of its `url_tokens`.

    The inverted index keys each rule by its first token only, which is the rarest in FP-growth's ordering. The
    rules are materialized, so Spark broadcasts the index if it is small and otherwise splits skewed partitions.
    """
    index_df = rules_df.selectExpr("tokens[0] AS token", "*")
    candidates_df = df.selectExpr("*", "explode(url_tokens) AS token").join(
        index_df, "token"
    )
    return candidates_df.filter(
        "forall(tokens, wanted -> array_contains(url_tokens, wanted))"
    ).drop("token")
