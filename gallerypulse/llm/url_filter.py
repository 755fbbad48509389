"""Allow or block pages using an arbitrarily large list of URL patterns.

Each rule is indexed by its literal token that occurs in the fewest URLs. URLs are joined to
candidate rules on token, and regular expressions are evaluated only for those candidates.

Patterns are matched against the URL without its scheme, with A-Z lowercased in the host. They are
literal text except for these anchors and wildcards:

    ||   at the start: anchors to the start of the host or one of its labels
    |    at the start or end: anchors to the start or end of the address
    *    matches any text
    ^    matches the end, or one character that is not an ASCII letter or digit
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    translate,
    when,
)

from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.llm.documents import unique_column_name, flatten_struct
from gallerypulse.operators.frames import join_on_key, create_literal_df
from gallerypulse.runtime import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

# Words that indicate a gambling, adult, pill, tracking or spam site at the start of a host label.
UNWANTED_HOST_WORDS = (
    "casino",
    "poker",
    "free-bets",
    "adult",
    "porn",
    "xxx",
    "cheap-pills",
    "viagra",
    "ads",
    "adserver",
    "spam",
)

# Added to every URL's tokens so that rules without a literal token are still evaluated.
_MATCH_ALL_TOKEN = ""


class Rule(NamedTuple):
    """One row of a rule table."""

    name: str
    pattern: str
    verdict: str
    priority: int = 0


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Build a path-prefix rule for a host and its subdomains, with above-default priority."""
    if not path.startswith("/") or set(host + path) & set("*^|?#"):
        raise ValueError(f"not a plain host and path: {host!r}, {path!r}")
    site = host.translate(str.maketrans(ascii_uppercase, ascii_lowercase)) + path
    return Rule(site, f"||{site}", verdict, priority=1)


def unwanted_host_rules() -> list[Rule]:
    """Return rules that block hosts matching `UNWANTED_HOST_WORDS`."""
    return [Rule(word, f"||{word}^", BLOCK) for word in UNWANTED_HOST_WORDS]


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a short rule list. Load long lists from a file with this schema."""
    rows = [rule._asdict() for rule in rules]
    return create_literal_df(
        spark, rows, "name STRING, pattern STRING, verdict STRING, priority INT"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of `url`, the name of the applied `rule`, and the `verdict`.

    Precedence is highest priority, then longest pattern, then block over allow. If no rule matches,
    `rule` is null and the verdict is `default`. The same applies to URLs that are null or lack
    `://`, whose host and path are empty. Rules without a pattern or a known verdict are ignored.
    """
    addresses_df = materialize_to_parquet(
        pages.select(_url_without_scheme().alias("address"))
        .filter("address != ''")
        .distinct()
    )
    tokens = array_union(
        split(_ascii_lower(col("address")), "[^a-z0-9]+"), array(lit(_MATCH_ALL_TOKEN))
    )
    url_tokens_df = addresses_df.select("address", explode(tokens).alias("token"))
    matches_df = url_tokens_df.join(
        _build_rule_index(rules, url_tokens_df), "token"
    ).filter("address RLIKE expression")
    top_rules_df = matches_df.groupBy("address").agg(
        *aliased_columns(winner="max(standing)")
    )

    address_col = unique_column_name(pages, "address")
    top_rule_col = unique_column_name(pages, "winner")
    # A null-safe join forces a new shuffle on both sides, so a skewed URL key can be split.
    join_condition = _url_without_scheme().eqNullSafe(col(address_col))
    joined_df = pages.join(
        top_rules_df.toDF(address_col, top_rule_col), join_condition, "left"
    )
    result_struct = struct(
        _extract_host().alias("host"),
        _extract_url_part(r"://[^/?#]*([^?#]*)").alias("path"),
        col(top_rule_col)["name"].alias("rule"),
        coalesce(col(top_rule_col)["verdict"], lit(default)).alias("verdict"),
    )
    return flatten_struct(joined_df, result_struct).drop(address_col, top_rule_col)


def _build_rule_index(rules: DataFrame, url_tokens_df: DataFrame) -> DataFrame:
    """Return each rule's rarest `token`, regex (`expression`) and precedence (`standing`)."""
    valid_rules_df = rules.filter(
        (col("pattern") != "") & col("verdict").isin(ALLOW, BLOCK)
    )
    rule_tokens_df = valid_rules_df.select(
        expr("struct(priority, length(pattern) AS length, verdict, name) AS standing"),
        _pattern_to_regex(col("pattern")).alias("expression"),
        explode_outer(_literal_tokens(col("pattern"))).alias("token"),
    )
    token_counts_df = join_on_key(
        rule_tokens_df, url_tokens_df.groupBy("token").count(), ["token"], "left"
    )
    rarest_token = coalesce(
        expr("min_by(token, struct(coalesce(count, 0), token))"), lit(_MATCH_ALL_TOKEN)
    )
    return materialize_to_parquet(
        token_counts_df.groupBy("standing", "expression").agg(
            rarest_token.alias("token")
        )
    )


def _literal_tokens(pattern: Column) -> Column:
    """Extract the whole tokens a match requires: those not next to `*` or an unanchored end."""
    return regexp_extract_all(
        _ascii_lower(pattern), lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), 0
    )


def _pattern_to_regex(pattern: Column) -> Column:
    start_anchor = (
        when(pattern.startswith("||"), r"\A(?:[^/?#]*\.)?")
        .when(pattern.startswith("|"), r"\A")
        .otherwise("")
    )
    remainder = regexp_replace(pattern, r"\A\|\|?", "")
    end_anchor = when(remainder.endswith("|"), r"\z").otherwise("")
    body = regexp_replace(
        regexp_replace(remainder, r"\|\z", ""), r"[\p{Punct}&&[^*^]]", r"\\$0"
    )
    for wildcard, regex in (("*", ".*"), ("^", r"(?:[^A-Za-z0-9]|\z)")):
        body = replace(body, lit(wildcard), lit(regex))
    return concat(lit("(?s)"), start_anchor, body, end_anchor)


def _url_without_scheme() -> Column:
    return concat(_extract_host(), _extract_url_part(r"(?s)://[^/?#]*(.*)"))


def _extract_host() -> Column:
    return _ascii_lower(_extract_url_part("://([^/?#]*)"))


def _extract_url_part(regex: str) -> Column:
    return coalesce(regexp_extract("url", regex, 1), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
