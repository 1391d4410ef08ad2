"""Small edge-case tables with ties, boundary values, nulls, near matches and a hot key on a third of the rows.

All data is synthetic, including the chat messages, keys and malformed text.
"""

import hashlib
import hmac
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests import plain_aes
from tests.support import EPOCH, TICKS_PER_SECOND, make_arrow_table, timetoken
from tidewire.options import OPTIONS
from tidewire.queries.security import DEMO_SIGNING_SECRET
from tidewire.schemas import TABLE_SCHEMAS

KELVIN_SIGN = "K"
CHANNELS = [
    *["lobby"] * 8,
    *[
        None,
        "",
        " ",
        "Lobby",
        " lobby ",
        "alerts",
        "status/eu=1",
        "control.main",
        "telemetry.*",
        "telemetry.gateway",
    ],
    *["salon.café", "salon.café", ".hidden", "k", KELVIN_SIGN, "50%:\\x"],
]
PUBLISHERS = ["svc"] * 3 + [None, "", "ann", "Ann", "bo", "cy"]
GROUPS = ["public"] * 3 + [None, "", "Public", "devices"]
CIPHER_KEYS = [None, "", "made-up-key-1", "made-up-key-2", "made-up-clé"]

# Date boundaries used by the queries, plus the hour skipped by daylight saving time in California.
ANCHOR_TIMETOKENS = [
    timetoken(text)
    for text in (
        "2025-03-03",
        "2025-03-09T10:00",
        "2025-03-10",
        "2025-03-17",
        "2025-03-20",
        "2025-03-31",
    )
]
# Offsets in seconds that match the thresholds used by the queries.
TIME_OFFSETS = [0, 0, 0, 1, 2, 3, 4, 15, 60, 300, 310, 1800, 3600]
EXTREME_TIMETOKENS = [-15, -10, 0, 7, 9 * 10**18]


def _random_timetoken(rng: Random) -> int:
    offset = rng.choice(TIME_OFFSETS) * rng.choice((-1, 1, 1, 2)) * TICKS_PER_SECOND
    return rng.choice(ANCHOR_TIMETOKENS) + offset + rng.choice((0, 0, 0, 1, -1, 9, 10))


def _timetoken_to_datetime(ticks: int) -> datetime:
    return EPOCH + timedelta(microseconds=ticks // 10)


def _random_payload(rng: Random, prior_timetokens: list[int]) -> str | None:
    request_id = rng.choice(["r1", "r1", "R1", "", 1, None])
    reply_to = rng.choice(
        [
            *map(str, prior_timetokens[-3:] * 3),
            *prior_timetokens[-1:],
            "-1",
            "9" * 25,
            " 1",
            "",
        ]
    )
    json_payloads = [
        {
            "type": rng.choice(["command", "ack", "ack", "Ack"]),
            "request_id": request_id,
        },
        {"type": "chat", "text": 'héllo "you"\n', "reply_to": reply_to},
        {
            "type": "reading",
            "temp": rng.choice([1.5, -2, 0.1, 1e20, "3", None, True, [1]]),
            "battery": rng.choice([5, 5.0, 2**31, -(2**31), "low", None]),
            **rng.choice(
                [
                    {},
                    {"firmware": "2.0"},
                    {"firmware": 2},
                    {"Temp": 4, "extra": {"a": [1]}},
                ]
            ),
        },
    ]
    texts = [
        None,
        "",
        "{}",
        " { } ",
        "{",
        "[1]",
        "7",
        "null",
        '"ack"',
        "plain\ttext\r\n",
        '{"type":"ack"} x',
        '{"":0}',
    ]
    texts.append('{"typ\\u0065":"re\\u0061ding","temp":2.5e1}')
    return (
        json.dumps(rng.choice(json_payloads))
        if rng.random() < 0.8
        else rng.choice(texts)
    )


def _random_messages(rng: Random) -> list[dict]:
    messages, timetokens_by_channel = [], {}
    for _ in range(700):
        channel, ticks = rng.choice(CHANNELS), _random_timetoken(rng)
        payload = _random_payload(rng, timetokens_by_channel.setdefault(channel, []))
        timetokens_by_channel[channel].append(ticks)
        messages.append(
            {
                "channel": channel,
                "timetoken": ticks,
                "publisher": rng.choice(PUBLISHERS),
                "payload": payload,
            }
        )
    thread_timetokens = [
        ANCHOR_TIMETOKENS[3] + n * 7 * TICKS_PER_SECOND for n in range(40)
    ]
    for parent, ticks in zip(thread_timetokens, thread_timetokens[1:]):
        messages.append(
            {
                "channel": "thread",
                "timetoken": ticks,
                "publisher": "bo",
                "payload": f'{{"reply_to":"{parent}"}}',
            }
        )
    messages += [
        {**rng.choice(messages), "timetoken": ticks} for ticks in EXTREME_TIMETOKENS
    ]
    messages += [dict(rng.choice(messages[:30])) for _ in range(80)]

    delivery_ids = rng.sample(range(-100, 10_000), len(messages))
    for delivery_id, message in zip(delivery_ids, messages):
        delay = rng.choice(
            [
                0,
                0,
                10,
                -50,
                3600 * TICKS_PER_SECOND,
                3600 * TICKS_PER_SECOND + 10,
                10**12,
            ]
        )
        base_ticks = (
            ANCHOR_TIMETOKENS[0]
            if message["timetoken"] in EXTREME_TIMETOKENS
            else message["timetoken"]
        )
        message |= {
            "delivery_id": delivery_id,
            "received_at": _timetoken_to_datetime(base_ticks + delay),
            "subscription": rng.choice(GROUPS),
        }
    return messages


def _definition(rng: Random) -> dict:
    names = [name or "" for name in rng.sample(CHANNELS, rng.choice([0, 1, 1, 2, 4]))]
    return {
        "reference_name": rng.choice(
            ["a", "a", "b.c-D_1", "solo", None, "", "no way", "line\n", "é"]
        ),
        "channels": rng.choice(
            [",".join(names)] * 6
            + [None, ",", ",".join(names) + ",,", f"own{rng.random()}"]
        ),
        "subscriber_key": rng.choice(["made-up-sub", "made-up-sub", "other", "", None]),
        "connection_timeout": rng.choice([None, 0, -1]),
        "subscribe_timeout": rng.choice([None, 0, -1, 60]),
        "max_reconnect_attempts": rng.choice([None, 0, 1, 2, 100, 101]),
        "secure": rng.choice([None, True, False]),
        "reconnection_policy": rng.choice(
            [None, "Linear", "EXPONENTIAL", "exponential", "none", "", " none"]
        ),
        "cipher_key": rng.choice(CIPHER_KEYS),
        "use_proxy": rng.choice([None, False, True]),
        "proxy_type": rng.choice(
            [None, "None", "HTTP", "socks", f"soc{KELVIN_SIGN}s", ""]
        ),
        "proxy_hostname": rng.choice([None, "", "proxy.example"]),
        "proxy_port": rng.choice([None, 0, 65535, 65536, -1]),
        "proxy_password": rng.choice([None, "made-up-password"]),
    }


def _random_config_id(rng: Random) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randrange(-2, 45)


def _add_duplicates(rng: Random, id_column: str, rows: list[dict]) -> list[dict]:
    rows = [
        row | {id_column: row_id}
        for row_id, row in zip(rng.sample(range(5000), len(rows)), rows)
    ]
    rows += rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def _random_sealed_message(rng: Random, sealed_id: int) -> dict:
    mode = rng.choice(["GCM", "CBC", "CBC", None, "cbc"])
    cipher_key = rng.choice(CIPHER_KEYS[1:])
    plaintext = rng.choice(
        [b"", "héllo\n".encode(), b"x" * 80, b"\xff\xfe", b"\xed\xa0\x80"]
    )
    ciphertext = plain_aes.encrypt_payload(
        plaintext, cipher_key, mode, rng.randbytes(16)
    )
    malformed = [
        None,
        "",
        "plain text",
        ciphertext[:-4],
        ciphertext[:16],
        ciphertext[:-1],
        ciphertext[:22] + "==",
        f"{ciphertext[:9]} {ciphertext[9:]}",
    ]
    payload = rng.choice(
        [ciphertext] * 12
        + [f"{ciphertext[:10]}\r\n{ciphertext[10:]}\n"] * 2
        + malformed
    )
    channel = rng.choice(CHANNELS)
    ticks = _random_timetoken(rng)
    signing_input = f"{channel or ''}\n{ticks}\n{payload or ''}".encode()
    digest = hmac.new(
        DEMO_SIGNING_SECRET.encode(), signing_input, hashlib.sha256
    ).hexdigest()
    return {
        "sealed_id": sealed_id,
        "config_id": rng.choice([_random_config_id(rng)] * 9 + [None]),
        "channel": channel,
        "timetoken": ticks,
        "payload": payload,
        "cipher_mode": mode,
        "signature": rng.choice(
            [None, "", digest, digest.upper(), digest[:-1], digest + " ", digest[::-1]]
        ),
    }


def _random_feed_line(rng: Random) -> str | None:
    timestamp = rng.choice(
        [
            17 * 10**15 + 1,
            "17000000000000001",
            "-5",
            "007",
            "+5",
            " 5",
            "",
            5.0,
            2**63,
            -(2**63),
            None,
            True,
        ]
    )
    record = {
        rng.choice(["timestamp"] * 9 + ["Timestamp"]): timestamp,
        "channel": rng.choice(CHANNELS),
        "payload": rng.choice(
            [None, "", 'a "b"\n', 7, False, {"b": [1, None], "a": "é"}]
        ),
    }
    line = json.dumps(record, ensure_ascii=False)
    return rng.choice(
        [line] * 12
        + [f" {line}\t", None, "", " ", line[:-1], f"[{line}]", line + line, "null"]
    )


def _random_properties(rng: Random) -> list[dict] | None:
    names = [option.name for option in OPTIONS] + [None, "Channels", "reference-name"]
    values = [
        None,
        "",
        "5",
        "+5",
        "-007",
        " 5",
        "5\n",
        "5.0",
        "٥",
        "2147483648",
        "-2147483648",
        "TRUE",
        "false",
        "a,b",
    ]
    entries = [
        {"name": rng.choice(names), "value": rng.choice(values)}
        for _ in range(rng.randrange(25))
    ]
    return rng.choice([entries] * 8 + [None, [None, *entries]])


def _random_history_page(rng: Random, page_id: int, messages: list[dict]) -> dict:
    channel = rng.choice(CHANNELS[4:13])
    channel_messages = [
        message for message in messages if message["channel"] == channel
    ]
    entries = [
        {name: message[name] for name in ("timetoken", "publisher", "payload")}
        | rng.choice(
            [{}] * 5
            + [
                {"payload": "edited"},
                {"publisher": None},
                {"timetoken": None},
                {"timetoken": ANCHOR_TIMETOKENS[2] + 5},
            ]
        )
        for message in rng.choices(channel_messages, k=12)
    ]
    return {
        "page_id": page_id,
        "channel": channel,
        "fetched_at": _timetoken_to_datetime(rng.choice(ANCHOR_TIMETOKENS[:2])),
        "messages": rng.choice([entries] * 6 + [None, [], [None, *entries]]),
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    messages = _random_messages(rng)
    statuses = (
        ["connected", "disconnected"] * 3
        + ["retry_failed"] * 5
        + ["gave_up", "heartbeat", "Connected"]
    )
    config_changes = [
        {
            "config_id": _random_config_id(rng),
            "changed_at": _timetoken_to_datetime(_random_timetoken(rng)),
            "deleted": deleted,
        }
        | ({} if deleted else _definition(rng))
        for deleted in rng.choices([False, True], [5, 1], k=400)
    ]
    group_changes = [
        {"group_name": rng.choice(GROUPS), "channel": rng.choice(CHANNELS)}
        | {
            "added": rng.random() < 0.5,
            "changed_at": _timetoken_to_datetime(_random_timetoken(rng)),
        }
        for _ in range(150)
    ]
    connection_events = [
        {
            "config_id": _random_config_id(rng),
            "occurred_at": _timetoken_to_datetime(_random_timetoken(rng)),
        }
        | {
            "status": rng.choice(statuses),
            "reason": rng.choice([None, "reset", "timeout"]),
        }
        for _ in range(1500)
    ]
    return {
        "feed_messages": messages,
        "feed_lines": [
            {
                "line_id": n,
                "file_name": f"day/{n % 3}.jsonl",
                "line": _random_feed_line(rng),
            }
            for n in range(200)
        ],
        "sealed_messages": [
            _random_sealed_message(rng, sealed_id) for sealed_id in range(400)
        ],
        "history_pages": [
            _random_history_page(rng, page_id, messages) for page_id in range(30)
        ],
        "subscription_configs": [
            {"config_id": n} | _definition(rng) for n in range(40)
        ],
        "config_changes": _add_duplicates(rng, "change_id", config_changes),
        "deploy_requests": [
            {
                "request_id": n,
                "submitted_at": EPOCH,
                "properties": _random_properties(rng),
            }
            for n in range(80)
        ],
        "channel_groups": [
            {"group_name": rng.choice(GROUPS), "channel": rng.choice(CHANNELS)}
            for _ in range(40)
        ],
        "group_changes": _add_duplicates(rng, "change_id", group_changes),
        "connection_events": _add_duplicates(rng, "event_id", connection_events),
        "publisher_labels": [
            {"publisher": name, "automated": n % 2, "fold": n}
            for n, name in enumerate(["ann", "svc", "bo", "gone"])
        ],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    for name, rows in generate_edge_case_tables(seed).items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    timestamps = [
        None,
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    events = [
        (n // 2, ts, None if n == 1 else -n, " Click" if n else None, None)
        for n, ts in enumerate(timestamps * 2)
    ]
    schema = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, props string"
    pq.write_table(make_arrow_table(schema, events), output_dir / "events.parquet")
