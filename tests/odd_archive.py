"""A small archive with far more edge cases than real logs. All data is synthetic, including the malformed messages."""

import base64
import random
from datetime import UTC, datetime, timedelta

from tests.support import EXPLOIT_PATH, payload, request
from tripline import schemas
from tripline.logs import Logs, topic_of
from tripline.plans.workspace import DEFAULT_CUTOFF

_MAX_INT64 = 2**63 - 1
_HOSTS = ["web1"] * 6 + [
    "web2",
    "web2",
    "WEB1",
    "web1 ",
    "wéb3",
    "web4",
    "web5",
    "\U0001f600",
    "\uffee",
    "",
    None,
]
_SOURCES = ["192.0.2.1"] * 5 + [
    "192.0.2.2",
    "192.0.2.3",
    "192.0.2.4",
    "192.0.2.1 ",
    "a,b",
    "2001:DB8::1",
    "",
    None,
]
_HASHES = ["aa" * 20, "AA" * 20, "bb" * 20, "cc" * 32, None]
_PROGRAMS = [
    "cmd.exe",
    "CMD.EXE",
    "powershell.exe",
    "w3wp.exe",
    "W3WP.exe",
    " cmd.exe ",
    "rare.exe",
    "",
    None,
]
_IDS = [1, 2, 3, 4, 5, None]
_NAMES = [
    "spinstall0.aspx",
    "spinstall٣.aspx",
    "spinstall_old.aspx",
    "SPINSTALL1.ASPX",
    "xxx.aspx",
    "Debug_Dev.js",
]
_REMOTES = [
    "x.tunnel.test",
    "tunnel.test",
    "X.TUNNEL.TEST",
    "a.tunnel.test.example",
    'q"].tunnel.test',
    ".new.test",
]
_ENCODED_COMMAND = (
    "run "
    + base64.b64encode(
        "echo the Layouts folder of this made-up host ©".encode()
    ).decode()
)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every archive table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        """Return a time near the default cutoff, on or one microsecond off a coarse grid, to hit exact boundaries."""
        grid_offset = choice(
            [
                timedelta(minutes=5) * rng.randint(-20, 20),
                timedelta(seconds=10) * rng.randint(-9, 9),
            ]
        )
        outlier_offset = timedelta(hours=choice([0] * 12 + [-25, -12, 12, 30]))
        return (
            DEFAULT_CUTOFF.replace(second=0)
            + outlier_offset
            + grid_offset
            + timedelta(microseconds=choice([0, 0, 0, 0, 1, -1]))
        )

    def random_event_time() -> datetime | None:
        unset_clock_time = datetime(
            choice([1601, 1970, 2000]), 1, 1, tzinfo=UTC
        ) + timedelta(seconds=choice([-30, 0, 30]))
        return choice(
            [random_timestamp()] * 30 + [None, unset_clock_time, unset_clock_time]
        )

    def make_web_request() -> dict:
        paths = [
            "/TOOLPANE.ASPX",
            "/%54oolPane%2easpx",
            "/%2554oolpane.aspx+%",
            "/%25%32%35%35%34oolpane.aspx%ff%4",
        ]
        return {
            "source_ip": choice(_SOURCES),
            "destination_hostname": choice(_HOSTS),
            "url_path": choice(
                [EXPLOIT_PATH] * 8
                + paths
                + ["/x/XXX.aspx", "spinstall0.aspx", "/", "", None]
            ),
            "query_string": choice(["a=1", "", None]),
            "request_method": choice(["POST"] * 6 + ["post", "POST ", "GET", None]),
            "user_agent": choice(["a", "b", "B", None]),
            "response_code": choice([199, 200, 299, 300, None]),
            "response_size": choice([0, _MAX_INT64, None]),
            "request_body": choice(['"quoted"\n\\ line\u2028', "", None]),
        }

    def make_process_event() -> dict:
        commands = [
            "type MachineKey",
            "machinekey",
            "aspnet\U0001f600regiis",
            "aspnet\nregiis",
            "aspnetregiis",
        ]
        return {
            "hostname": choice(_HOSTS),
            "process_id": choice(_IDS),
            "process_name": choice(_PROGRAMS),
            "command_line": choice(
                [
                    *commands,
                    _ENCODED_COMMAND,
                    "".join(map(chr, range(48, 100))),
                    "",
                    None,
                ]
            ),
            "parent_process_id": choice(_IDS),
            "parent_process_name": choice(_PROGRAMS),
            "user_name": choice(["svc", None]),
            "process_hash": choice(_HASHES),
        }

    def make_file_event() -> dict:
        name = choice([*_NAMES, "spinstall1.aspx.xxx.aspx", "notes.txt", None])
        return {
            "hostname": choice(_HOSTS),
            "file_path": choice(
                [f"D:\\site\\{name}"] * 3 + [f"d:\\SITE\\{name}", None]
            ),
            "file_name": name,
            "file_hash": choice(_HASHES),
            "action": choice(["create"] * 4 + ["delete", "delete", "CREATE", None]),
            "process_name": choice(_PROGRAMS),
            "process_id": choice(_IDS),
        }

    def make_connection() -> dict:
        return {
            "hostname": choice([*_HOSTS, *(f"db{i}" for i in range(6))]),
            "process_name": choice(_PROGRAMS),
            "process_id": choice(_IDS),
            "local_address": choice([f"10.0.0.{rng.randint(1, 40)}"] * 9 + [None]),
            "remote_address": choice(
                [f"10.0.0.{rng.randint(1, 40)}"] * 8
                + [*_REMOTES, "192.0.2.2", "", None]
            ),
            "remote_port": choice([445, 445, 3389, 443, 4444, None]),
            "protocol": choice(["tcp"] * 4 + ["TCP", None]),
            "direction": choice(["outbound"] * 5 + ["inbound", None]),
            "bytes_sent": choice(
                [
                    -1,
                    0,
                    1,
                    500_000,
                    500_000,
                    1_000_000,
                    1_000_001,
                    _MAX_INT64 - 9,
                    _MAX_INT64,
                    None,
                ]
            ),
            "bytes_received": choice([-1, 0, 5, None]),
        }

    def make_chain() -> dict:
        generators_by_type = {
            schemas.TIMESTAMP: random_event_time,
            schemas.BIGINT: lambda: choice(
                [0, 0, 1, 1, 3, -1, None] * 5 + [_MAX_INT64]
            ),
            schemas.INT: lambda: choice([15, 49, 50, 74, 75, 89, 90, None]),
            schemas.STRING: lambda: choice(["text", "", None]),
        }
        schema = choice(
            [schemas.INSTANT_DETECTION, schemas.WINDOWED_CHAIN, schemas.EXTENDED_CHAIN]
        )
        actor = choice(["Amber", "Amber", "Wicker", "Unknown", "unknown", "", None])
        record = {field.name: generators_by_type[field.dataType]() for field in schema}
        return record | {"hostname": choice(_HOSTS), "threat_actor": actor}

    def make_message(record: dict, schema) -> dict:
        non_string_field = choice(
            [field for field in schema if field.dataType != schemas.STRING]
        )
        invalid_values = (
            ["soon", "2025-02-30T00:00:00Z"]
            if non_string_field.dataType == schemas.TIMESTAMP
            else [1.5, True, [1], 2**63, "x"]
        )
        text = payload(record)
        malformed_payloads = [
            payload({**record, non_string_field.name: choice(invalid_values)})
        ] * 5 + [text[:-1], text + text, f"[{text}]", " \n", None]
        edge_case_payloads = [
            f"\n {text}\t",
            payload({**record, "Hostname": {"nested": [1]}, "flag": False}),
            "{}",
        ]
        return {
            "payload": choice([text] * 60 + malformed_payloads + edge_case_payloads),
            "arrived_at": random_timestamp(),
        }

    event_factories = dict(
        zip(
            Logs._fields,
            (make_web_request, make_process_event, make_file_event, make_connection),
        )
    )
    beacon = {
        "hostname": "web2",
        "remote_address": "beat.test",
        "remote_port": 443,
        "direction": "outbound",
    }
    beacon_events = [
        {**beacon, "timestamp": DEFAULT_CUTOFF + timedelta(seconds=offset)}
        for offset in (*range(0, 481, 60), 546, 613)
    ]
    upload = {
        **beacon,
        "remote_address": "drip.test",
        "protocol": "tcp",
        "bytes_sent": 500_000,
    }
    slow_exfil_events = [
        {**upload, "timestamp": DEFAULT_CUTOFF + timedelta(seconds=offset)}
        for offset in (0, 1800, 3600, 5399.999999, 5400, 5400)
    ]
    tables = {"log_messages": []}
    for name, make_event in event_factories.items():
        events = [
            {"timestamp": random_event_time(), **make_event()} for _ in range(500)
        ]
        events += (
            beacon_events + slow_exfil_events if make_event is make_connection else []
        )
        events_with_duplicates = events + rng.sample(events, 20)
        records = [
            {"record_id": record_id, **event, "arrived_at": random_timestamp()}
            for record_id, event in enumerate(events_with_duplicates)
        ]
        tables[name] = rng.sample(records + rng.sample(records, 30), len(records) + 30)
        topic = topic_of(name)
        tables["log_messages"] += [
            {"topic": topic, **make_message(event, schemas.LOG_TOPICS[topic])}
            for event in events_with_duplicates
        ]
    tables["chain_messages"] = [
        make_message(make_chain(), schemas.ANY_CHAIN) for _ in range(500)
    ]
    indicators = [
        ("192.0.2.2", "ip", "Amber"),
        ("192.0.2.3", "ip", "Wicker's ${x} \\"),
        ("192.0.2.4", "ip", "Unknown"),
        ("aa" * 20, "hash", 'shell "a".aspx'),
        ("tunnel.test", "domain", "tunnel"),
    ]
    tables["threat_intel"] = [
        dict(zip(schemas.INDICATOR.names, entry)) for entry in indicators
    ]
    tables["intel_updates"] = [
        {
            "indicator": indicator,
            "kind": choice([kind] * 6 + ["hash", "url", None]),
            "label": choice(["Amber", "Cinder", "Ösel", None]),
            "change_type": choice(["upsert"] * 5 + ["remove", "rename", None]),
            "effective_at": random_event_time(),
            "arrived_at": random_timestamp(),
        }
        for kind, values in (
            ("ip", _SOURCES),
            ("hash", _HASHES),
            ("domain", ["tunnel.test", "New.Test", "test"]),
        )
        for indicator in values * 4
    ]
    verdicts = [0, 0, 1, 1, 2, None]
    tables["request_labels"] = [
        {"record_id": rng.randint(0, 600), "malicious": choice(verdicts)}
        for _ in range(300)
    ]
    tables["host_verdicts"] = [
        {
            "hostname": choice(_HOSTS) or "idle",
            "hour_start": random_timestamp(),
            "compromised": choice(verdicts),
        }
        for _ in range(80)
    ]
    clock_skews = [timedelta(minutes=5, microseconds=micros) for micros in (0, 1)] + [
        timedelta(days=9999)
    ]
    arrival_time = DEFAULT_CUTOFF - timedelta(seconds=1)
    future_requests = [
        {**request(timestamp=arrival_time + skew), "destination_hostname": "hasty"}
        for skew in clock_skews
    ]
    tables["unsynced_messages"] = tables["log_messages"] + [
        {
            "topic": schemas.WEB_TOPIC,
            "payload": payload(record),
            "arrived_at": arrival_time,
        }
        for record in future_requests
    ]
    return tables
