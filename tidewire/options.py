"""The sixteen subscription options and the validation rules for a single subscription.

``operators.definitions`` uses the same constants to parse and validate a table of definitions.
This module has no Spark dependency, because data sources are configured without a SparkSession.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple


class Option(NamedTuple):
    """An option's property name, column in the definitions table, type, default and flags."""

    name: str
    column: str
    type: str = "string"
    default: str | int | bool | None = None
    required: bool = False
    secret: bool = False


# Names and defaults match those used by existing subscription definitions.
OPTIONS = (
    Option("referenceName", "reference_name", required=True),
    Option("channels", "channels", required=True),
    Option("subscriber-key", "subscriber_key", required=True),
    Option("secure", "secure", "boolean", default=True),
    Option("connection-timeout", "connection_timeout", "int", default=5),
    Option("subscribe-timeout", "subscribe_timeout", "int", default=310),
    Option("reconnection-policy", "reconnection_policy", default="Linear"),
    Option("max-reconnect-attempts", "max_reconnect_attempts", "int", default=5),
    Option("cipher-key", "cipher_key", secret=True),
    Option("use-proxy", "use_proxy", "boolean", default=False),
    Option("proxy-type", "proxy_type", default="None"),
    Option("proxy-hostname", "proxy_hostname"),
    Option("proxy-port", "proxy_port", "int"),
    Option("proxy-username", "proxy_username"),
    Option("proxy-password", "proxy_password", secret=True),
    Option("schema", "output_schema"),
)
OPTION_COLUMNS = tuple(option.column for option in OPTIONS)
OPTIONS_SCHEMA = ", ".join(f"{option.column} {option.type}" for option in OPTIONS)
DEFAULTS = {option.column: option.default for option in OPTIONS}

# Allowed option values. Policies and proxy types are matched case-insensitively (ASCII only).
REFERENCE_NAME_PATTERN = "[A-Za-z0-9_.-]+"
INTEGER_PATTERN = "[+-]?[0-9]+"
RECONNECTION_POLICIES = ("none", "linear", "exponential")
PROXY_TYPES = ("none", "http", "socks", "direct")
INT_MAX = 2**31 - 1
DOCUMENTED_RANGES = {
    "connection_timeout": (0, INT_MAX),
    "subscribe_timeout": (0, INT_MAX),
    "max_reconnect_attempts": (1, 100),
    "proxy_port": (0, 65535),
}

# Reconnection backoff in seconds: constant for the linear policy, doubling from 1 up to the cap for exponential.
LINEAR_WAIT = 3
MAX_EXPONENTIAL_WAIT = 32


class ValidationFailure(NamedTuple):
    """An option name and the validation rule it violates."""

    property: str
    rule: str


class InvalidOptions(ValueError):
    """Raised with all of a subscription's validation failures. Values are omitted because some are secrets."""

    def __init__(self, failures: list[ValidationFailure]):
        super().__init__(failures)
        self.failures = failures

    def __str__(self) -> str:
        return "invalid subscription: " + ", ".join(
            f"{name} ({rule})" for name, rule in self.failures
        )


def split_channels(channel_list: str) -> list[str]:
    """Split a comma-separated list into distinct names, preserving whitespace and dropping trailing empty names."""
    names = channel_list.rstrip(",")
    return sorted(set(names.split(","))) if names or not channel_list else []


@dataclass(frozen=True)
class Subscription:
    """A subscription with typed options and defaults applied. Secrets are excluded from its ``repr``."""

    reference_name: str
    channels: str
    subscriber_key: str | None = field(default=None, repr=False)
    secure: bool = DEFAULTS["secure"]
    connection_timeout: int = DEFAULTS["connection_timeout"]
    subscribe_timeout: int = DEFAULTS["subscribe_timeout"]
    reconnection_policy: str = DEFAULTS["reconnection_policy"]
    max_reconnect_attempts: int = DEFAULTS["max_reconnect_attempts"]
    cipher_key: str | None = field(default=None, repr=False)
    use_proxy: bool = DEFAULTS["use_proxy"]
    proxy_type: str = DEFAULTS["proxy_type"]
    proxy_hostname: str | None = None
    proxy_port: int | None = None
    proxy_username: str | None = None
    proxy_password: str | None = field(default=None, repr=False)
    output_schema: str | None = field(default=None, repr=False)

    @classmethod
    def from_properties(cls, properties: Mapping[str, str | None]) -> Subscription:
        """Parse string properties into a subscription, or raise ``InvalidOptions`` listing every failure."""
        values, failures = dict(DEFAULTS), []
        for option in OPTIONS:
            text = properties.get(option.name)
            if text is None:
                if option.required:
                    failures.append(ValidationFailure(option.name, "missing"))
            elif (value := _parse_option(text, option.type)) is None:
                failures.append(ValidationFailure(option.name, "unparsable"))
            else:
                values[option.column] = value
        subscription = cls(**values)
        reported = {failure.property for failure in failures}
        failures += [
            failure
            for failure in subscription.failures()
            if failure.property not in reported
        ]
        if failures:
            raise InvalidOptions(failures)
        return subscription

    def failures(self) -> list[ValidationFailure]:
        """Return a failure for each deployment rule this subscription violates."""
        proxy_type = _fold(self.proxy_type)
        rules = {
            ("referenceName", "invalid_name"): not re.fullmatch(
                REFERENCE_NAME_PATTERN, self.reference_name or ""
            ),
            ("channels", "missing"): self.channels is None,
            ("reconnection-policy", "unsupported_value"): (
                _fold(self.reconnection_policy) not in RECONNECTION_POLICIES
            ),
            ("proxy-type", "proxy_type_none"): self.use_proxy and proxy_type == "none",
            ("proxy-type", "unsupported_value"): self.use_proxy
            and proxy_type not in PROXY_TYPES,
            ("proxy-hostname", "missing"): self.use_proxy
            and self.proxy_hostname is None,
            ("proxy-port", "missing"): self.use_proxy and self.proxy_port is None,
        }
        return [
            ValidationFailure(*rule) for rule, violated in rules.items() if violated
        ]

    def validate(self) -> None:
        """Raise ``InvalidOptions`` unless the subscription can be deployed."""
        if failures := self.failures():
            raise InvalidOptions(failures)

    @property
    def channel_names(self) -> list[str]:
        return split_channels(self.channels)

    def reconnection_waits(self) -> Iterator[int]:
        """Yield the backoff delay in seconds before each retry allowed by the reconnection policy."""
        policy = _fold(self.reconnection_policy)
        delay = LINEAR_WAIT if policy == "linear" else 1
        for _ in range(0 if policy == "none" else self.max_reconnect_attempts):
            yield delay
            if policy == "exponential":
                delay = min(2 * delay, MAX_EXPONENTIAL_WAIT)


def _fold(text: str) -> str:
    return text.lower() if text.isascii() else text


def _parse_option(text: str, option_type: str) -> str | int | bool | None:
    if option_type == "boolean":
        return {"true": True, "false": False}.get(_fold(text))
    if option_type == "int":
        is_int32 = (
            re.fullmatch(INTEGER_PATTERN, text) and -INT_MAX - 1 <= int(text) <= INT_MAX
        )
        return int(text) if is_int32 else None
    return text
