"""Validation reports the same failures for a single subscription and for a DataFrame of subscriptions."""

import pickle

import pytest

from tests.support import to_multiset, make_df, read_parquet_rows
from tidewire.operators.definitions import (
    bind_options,
    validate_requests,
    validate_subscriptions,
)
from tidewire.options import OPTIONS, InvalidOptions, Subscription, split_channels
from tidewire.schemas import TABLE_SCHEMAS
from tidewire.sources.logs import read_table

# The key and credentials are dummy test values.
VALID_DEFINITION = {
    "reference_name": "Feed1",
    "channels": "news",
    "subscriber_key": "made-up-key",
    "connection_timeout": 0,
    "reconnection_policy": "linear",
    "use_proxy": True,
    "proxy_type": "socks",
    "proxy_hostname": "proxy.example",
    "proxy_port": 1080,
    "proxy_username": "someone",
    "proxy_password": "made-up-password",
}

VALIDATION_CASES = [
    ({}, []),
    ({"reference_name": "what?!"}, [("referenceName", "invalid_name")]),
    ({"reference_name": "Feed1\n"}, [("referenceName", "invalid_name")]),
    (
        {"reconnection_policy": "sometimes"},
        [("reconnection-policy", "unsupported_value")],
    ),
    ({"proxy_type": "pigeon"}, [("proxy-type", "unsupported_value")]),
    ({"proxy_type": "socKs"}, [("proxy-type", "unsupported_value")]),
    ({"proxy_type": "None"}, [("proxy-type", "proxy_type_none")]),
    ({"proxy_type": None}, [("proxy-type", "proxy_type_none")]),
    ({"proxy_hostname": None}, [("proxy-hostname", "missing")]),
    ({"proxy_port": None}, [("proxy-port", "missing")]),
    (
        {"reconnection_policy": "", "proxy_hostname": None, "proxy_port": None},
        [
            ("reconnection-policy", "unsupported_value"),
            ("proxy-hostname", "missing"),
            ("proxy-port", "missing"),
        ],
    ),
    ({"use_proxy": False, "proxy_type": "pigeon", "proxy_hostname": None}, []),
    ({"reconnection_policy": "EXPONENTIAL", "proxy_type": "Http"}, []),
    ({"proxy_hostname": ""}, []),
    ({"reconnection_policy": None, "use_proxy": None, "proxy_type": None}, []),
    ({"proxy_port": 70000, "max_reconnect_attempts": 0}, []),
]


def to_properties(definition: dict) -> dict[str, str]:
    return {
        option.name: str(definition[option.column])
        for option in OPTIONS
        if definition.get(option.column) is not None
    }


def get_validation_failures(properties: dict[str, str]) -> list:
    try:
        Subscription.from_properties(properties)
    except InvalidOptions as error:
        return error.failures
    return []


@pytest.mark.parametrize(("change", "expected"), VALIDATION_CASES)
def test_single_subscription_reports_all_failures(change, expected):
    assert get_validation_failures(to_properties(VALID_DEFINITION | change)) == expected


def test_dataframe_validation_reports_same_failures(spark):
    rows = [
        VALID_DEFINITION | change | {"config_id": config_id}
        for config_id, (change, _) in enumerate(VALIDATION_CASES)
    ]
    expected = [
        (config_id, *failure)
        for config_id, (_, failures) in enumerate(VALIDATION_CASES)
        for failure in failures
    ]
    assert to_multiset(
        validate_subscriptions(
            make_df(spark, TABLE_SCHEMAS["subscription_configs"], rows)
        )
    ) == to_multiset(expected)


def test_strict_validation_enforces_documented_ranges(spark):
    definition = VALID_DEFINITION | {
        "config_id": 1,
        "proxy_port": 70000,
        "max_reconnect_attempts": 0,
        "proxy_hostname": None,
    }
    failures_df = validate_subscriptions(
        make_df(spark, TABLE_SCHEMAS["subscription_configs"], [definition]), strict=True
    )
    assert to_multiset(failures_df) == to_multiset(
        [
            (1, "proxy-port", "out_of_range"),
            (1, "max-reconnect-attempts", "out_of_range"),
            (1, "proxy-hostname", "missing"),
        ]
    )


def test_binding_failures_match_for_single_request_and_dataframe(spark, awkward_dir):
    bound_df = bind_options(read_table(spark, awkward_dir, "deploy_requests"))
    bad_properties = dict(bound_df.select("request_id", "bad_properties").collect())
    binding_rules = {"unparsable", "missing"}
    for request in read_parquet_rows(awkward_dir, "deploy_requests"):
        entries = [
            entry
            for entry in request["properties"] or []
            if entry and entry["value"] is not None
        ]
        failures = get_validation_failures(
            {entry["name"]: entry["value"] for entry in entries}
            | {"use-proxy": "false"}
        )
        expected = sorted(name for name, rule in failures if rule in binding_rules)
        reported = bad_properties[request["request_id"]].split(",")
        assert [name for name in reported if name not in ("", "use-proxy")] == expected


def test_validation_failures_match_for_single_request_and_dataframe(spark, data_dir):
    expected = []
    for request in read_parquet_rows(data_dir, "deploy_requests"):
        properties = {
            entry["name"]: entry["value"]
            for entry in request["properties"] or []
            if entry["value"] is not None
        }
        expected += [
            (request["request_id"], *failure)
            for failure in get_validation_failures(properties)
        ]
    assert to_multiset(
        validate_requests(read_table(spark, data_dir, "deploy_requests"))
    ) == to_multiset(expected)
    assert {"missing", "unparsable", "unsupported_value"} <= {
        rule for *_, rule in expected
    }


def test_omitted_options_use_defaults():
    subscription = Subscription.from_properties(
        {"referenceName": "a", "channels": "b", "subscriber-key": "c"}
    )
    assert (subscription.connection_timeout, subscription.subscribe_timeout) == (5, 310)
    assert (subscription.secure, subscription.use_proxy) == (True, False)


@pytest.mark.parametrize(
    ("policy", "attempts", "waits"),
    [
        ("None", 5, []),
        ("Linear", 3, [3, 3, 3]),
        ("exponential", 8, [1, 2, 4, 8, 16, 32, 32, 32]),
        ("linear", 0, []),
    ],
)
def test_backoff_follows_reconnection_policy(policy, attempts, waits):
    subscription = Subscription(
        "a", "b", reconnection_policy=policy, max_reconnect_attempts=attempts
    )
    assert list(subscription.reconnection_waits()) == waits


def test_repr_and_errors_omit_secrets():
    assert "made-up" not in repr(
        Subscription(**VALID_DEFINITION, cipher_key="made-up-cipher")
    )
    with pytest.raises(InvalidOptions) as exc_info:
        Subscription.from_properties(
            to_properties(VALID_DEFINITION | {"proxy_port": "made-up-typo"})
        )
    assert (
        str(pickle.loads(pickle.dumps(exc_info.value)))
        == "invalid subscription: proxy-port (unparsable)"
    )


def test_split_channels_does_not_trim_names():
    assert split_channels("b, a,b,,") == [" a", "b"]
