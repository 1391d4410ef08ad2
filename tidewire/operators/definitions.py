"""Subscription definitions: option parsing, validation and defaults."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.evaluation import evaluate_once
from tidewire.functions.text import ascii_lower, fully_matches
from tidewire.options import (
    DEFAULTS,
    DOCUMENTED_RANGES,
    INTEGER_PATTERN,
    OPTIONS,
    PROXY_TYPES,
    RECONNECTION_POLICIES,
    REFERENCE_NAME_PATTERN,
    Option,
)
from tidewire.plans.joins import lookup_join

_OPTION_NAME_BY_COLUMN = {option.column: option.name for option in OPTIONS}


def option_or_default(column: str) -> Column:
    """Return an option's value, or its default if null."""
    return F.coalesce(column, F.lit(DEFAULTS[column]))


def reconnection_policy() -> Column:
    """Return the effective reconnection policy in lowercase."""
    return ascii_lower(option_or_default("reconnection_policy"))


def bind_options(requests: DataFrame) -> DataFrame:
    """Replace each request's ``properties`` array with the sixteen typed option columns.

    Unknown names and null values are ignored, and duplicate names use the last value. Missing options
    take their defaults. ``bad_properties`` lists unparsable options, which become null, and missing
    required options.
    """
    names = F.col("_given.name")
    values = F.col("_given.value")

    def get_raw_value(option: Option) -> Column:
        return F.get(values, F.array_position(names, option.name).cast("int") - 1)

    def parse_or_default(option: Option) -> Column:
        text = F.col(option.column)
        return F.when(text.isNull(), F.lit(option.default).cast(option.type)).otherwise(
            _parse_option(text, option.type)
        )

    def is_invalid(option: Option) -> Column:
        text = F.col(option.column)
        return F.when(text.isNull(), option.required).otherwise(
            _parse_option(text, option.type).isNull()
        )

    reversed_properties = F.reverse(
        F.filter("properties", lambda entry: entry["value"].isNotNull())
    )
    to_check = sorted(
        option for option in OPTIONS if option.required or option.type != "string"
    )
    return (
        requests.withColumn("_given", evaluate_once(reversed_properties))
        .withColumns({option.column: get_raw_value(option) for option in OPTIONS})
        .withColumn(
            "bad_properties",
            F.concat_ws(
                ",", *(F.when(is_invalid(option), option.name) for option in to_check)
            ),
        )
        .withColumns({option.column: parse_or_default(option) for option in OPTIONS})
        .drop("properties", "_given")
    )


def _parse_option(text: Column, data_type: str) -> Column:
    if data_type == "int":
        return F.when(fully_matches(text, INTEGER_PATTERN), text.try_cast("int"))
    if data_type == "boolean":
        return F.when(ascii_lower(text) == "true", True).when(
            ascii_lower(text) == "false", False
        )
    return text


def _rule_violations(rules: Mapping[tuple[str, str], Column]) -> Column:
    """Return an array with a ``(property, rule)`` struct for each violation condition that is true."""
    failures = (
        F.when(
            is_violated,
            F.struct(F.lit(name).alias("property"), F.lit(rule).alias("rule")),
        )
        for (name, rule), is_violated in rules.items()
    )
    return F.array_compact(F.array(*failures))


def deployment_failures() -> Column:
    """Return an array of the rule violations that block deployment, empty if the definition is valid."""
    use_proxy = option_or_default("use_proxy")
    proxy_type = ascii_lower(option_or_default("proxy_type"))
    name = F.coalesce("reference_name", F.lit(""))
    return _rule_violations(
        {
            ("referenceName", "invalid_name"): ~fully_matches(
                name, REFERENCE_NAME_PATTERN
            ),
            ("reconnection-policy", "unsupported_value"): ~reconnection_policy().isin(
                *RECONNECTION_POLICIES
            ),
            ("proxy-type", "proxy_type_none"): use_proxy & (proxy_type == "none"),
            ("proxy-type", "unsupported_value"): use_proxy
            & ~proxy_type.isin(*PROXY_TYPES),
            ("proxy-hostname", "missing"): use_proxy & F.col("proxy_hostname").isNull(),
            ("proxy-port", "missing"): use_proxy & F.col("proxy_port").isNull(),
        }
    )


def is_valid() -> Column:
    """Return whether a definition can be deployed."""
    return F.size(deployment_failures()) == 0


def valid_definitions(definitions: DataFrame) -> DataFrame:
    """Return the definitions that can be deployed."""
    return definitions.where(is_valid())


def validate_subscriptions(definitions: DataFrame, strict: bool = False) -> DataFrame:
    """Return one ``(config_id, property, rule)`` row per violation. ``strict`` adds ``strict_failures``."""
    failures = definitions.select("config_id", F.inline(deployment_failures()))
    return failures.unionByName(strict_failures(definitions)) if strict else failures


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return one ``(request_id, property, rule)`` row per validation failure in the raw requests.

    A ``missing`` or ``unparsable`` property is reported once, and its other violations are suppressed.
    """
    required = [option.name for option in OPTIONS if option.required]
    bad_names = F.array_remove(F.split("bad_properties", ","), "")

    def to_failure(name: Column) -> Column:
        rule = F.when(name.isin(required), "missing").otherwise("unparsable")
        return F.struct(name.alias("property"), rule.alias("rule"))

    violations = F.filter(
        deployment_failures(),
        lambda failure: ~F.array_contains(bad_names, failure["property"]),
    )
    return bind_options(requests).select(
        "request_id", F.inline(F.concat(F.transform(bad_names, to_failure), violations))
    )


def strict_failures(definitions: DataFrame) -> DataFrame:
    """Return non-blocking violations: missing channels or keys, out-of-range values and duplicate names."""
    rules = {
        ("channels", "missing"): F.coalesce(
            fully_matches(F.col("channels"), ",*"), F.lit(True)
        ),
        ("subscriber-key", "missing"): F.coalesce("subscriber_key", F.lit("")) == "",
    }
    for column, (min_value, max_value) in DOCUMENTED_RANGES.items():
        rules[_OPTION_NAME_BY_COLUMN[column], "out_of_range"] = ~F.col(column).between(
            min_value, max_value
        )

    names = definitions.where(F.col("reference_name").isNotNull()).select(
        "config_id", "reference_name"
    )
    duplicate_names = (
        names.groupBy("reference_name").count().where(F.col("count") > 1).drop("count")
    )
    duplicates = lookup_join(
        names, duplicate_names, ["reference_name"], "left_semi"
    ).select(
        "config_id",
        F.lit("referenceName").alias("property"),
        F.lit("duplicate").alias("rule"),
    )
    return definitions.select(
        "config_id", F.inline(_rule_violations(rules))
    ).unionByName(duplicates)


def deployment_report(definitions: DataFrame) -> DataFrame:
    """Report whether each definition is accepted and, if so, its dataset and effective options.

    The report shows whether a cipher key is set, but never the key itself.
    """
    option_columns = (
        "connection_timeout",
        "subscribe_timeout",
        "max_reconnect_attempts",
        "secure",
        "use_proxy",
    )
    settings = {
        "dataset": F.col("reference_name"),
        "reconnection_policy": reconnection_policy(),
        **{column: option_or_default(column) for column in option_columns},
        "encrypted": F.col("cipher_key").isNotNull(),
    }
    is_accepted = F.col("n_failures") == 0
    return definitions.withColumn("n_failures", F.size(deployment_failures())).select(
        "config_id",
        is_accepted.alias("accepted"),
        "n_failures",
        *(F.when(is_accepted, value).alias(name) for name, value in settings.items()),
    )
