"""Test the base64 and percent decoders against the Python standard library. All commands are synthetic."""

import base64
import random
import re

from tests.support import query_duckdb, make_df, launch, request, collect_sorted_rows
from tripline.functions.encodings import percent_decoded
from tripline.operators import process_hunts
from tripline.plans import hunts

KEYWORDS = ("spinstall", "machinekey", "layouts")


def decode_base64_tokens(command: str | None) -> list[bytes]:
    """Decode each base64 token of at least 40 characters, skipping tokens with insufficient padding."""
    tokens = re.findall(r"([A-Za-z0-9+/]{40,})(={0,2})", command or "")
    return [
        base64.b64decode(token + "=" * (-len(token) % 4))
        for token, padding in tokens
        if len(padding) >= -len(token) % 4
    ]


def findings(commands: list[tuple[int, str | None]], charset: str) -> list[tuple]:
    results = []
    for record_id, command in commands:
        decoded_texts = [
            data.decode(charset, "ignore") for data in decode_base64_tokens(command)
        ]
        matches = [
            (keyword, text[:500])
            for text in decoded_texts
            for keyword in KEYWORDS
            if keyword in text.lower()
        ]
        results += [(record_id, *match) for match in matches[:1]]
    return sorted(results)


def random_commands(charset: str) -> list[str | None]:
    rng = random.Random(1)
    words = [
        "SpInStAlL",
        "MachineKey",
        "layouts",
        "lay",
        "outs",
        "nothing here ",
        "é\U0001f600",
        "x" * 520,
    ]
    noise_bytes = [
        b"\xff",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\x00\xd8",
        b"\x00\xdc",
        b"\xfe\xff",
        b"\xff\xfe",
    ]

    def make_token() -> str:
        data = b"".join(
            rng.choices(
                [word.encode(charset) for word in words] * 2 + noise_bytes,
                k=rng.randint(1, 9),
            )
        )
        return base64.b64encode(data).decode().rstrip("=") + rng.choice(
            ["", "=", "==", "===", "A"]
        )

    return [
        None,
        "",
        *(
            " -e ".join(make_token() for _ in range(rng.randint(1, 3)))
            for _ in range(2_000)
        ),
    ]


def test_utf8_hunt_on_random_tokens(spark):
    commands = random_commands("utf-8")
    actual_df = process_hunts.find_encoded_commands(
        make_df(spark, "process_events", [launch(command_line=c) for c in commands])
    )
    expected = [
        (record_id, text)
        for record_id, _, text in findings(list(enumerate(commands, 1)), "utf-8")
    ]
    assert len(expected) > 500
    assert collect_sorted_rows(actual_df, "record_id", "decoded_command") == expected


def test_utf16_hunt_on_random_tokens(spark):
    commands = random_commands("utf-16-le")
    actual_df = process_hunts.find_utf16_commands(
        make_df(spark, "process_events", [launch(command_line=c) for c in commands])
    )
    expected = findings(list(enumerate(commands, 1)), "utf-16-le")
    assert len(expected) > 500
    assert (
        collect_sorted_rows(actual_df, "record_id", "keyword", "decoded_command")
        == expected
    )


def test_utf8_and_utf16_hunts_on_fleet_archive(spark, fleet):
    commands = collect_sorted_rows(
        query_duckdb(fleet, "SELECT record_id, command_line FROM process_events")
    )
    expected_utf8 = [
        (record_id, text) for record_id, _, text in findings(commands, "utf-8")
    ]
    expected_utf16 = sorted(set(findings(commands, "utf-16-le")))
    assert expected_utf8 and expected_utf16
    assert (
        collect_sorted_rows(
            hunts.hunt_encoded_commands(spark, fleet), "record_id", "decoded_command"
        )
        == expected_utf8
    )
    assert (
        collect_sorted_rows(
            hunts.hunt_utf16_commands(spark, fleet),
            "record_id",
            "keyword",
            "decoded_command",
        )
        == expected_utf16
    )


def test_detects_keyword_at_end_of_long_command(spark):
    text = "é" * 300_000 + " layouts"
    events = [
        launch(command_line=base64.b64encode(text.encode(charset)).decode())
        for charset in ("utf-8", "utf-16-le")
    ]
    events_df = make_df(spark, "process_events", events)
    assert collect_sorted_rows(
        process_hunts.find_encoded_commands(events_df), "record_id", "decoded_command"
    ) == [(1, "é" * 500)]
    assert collect_sorted_rows(
        process_hunts.find_utf16_commands(events_df), "record_id", "decoded_command"
    ) == [(2, "é" * 500)]


def test_percent_decoding_only_decodes_ascii_escapes(spark):
    rng = random.Random(2)
    paths = [
        "".join(rng.choices("%%%%2255074fFeg+é -", k=rng.randint(0, 14)))
        for _ in range(3_000)
    ]
    requests_df = make_df(spark, "web_logs", [request(url_path=path) for path in paths])
    expected = [
        (
            path,
            re.sub("%([0-7][0-9a-fA-F])", lambda match: chr(int(match[1], 16)), path),
        )
        for path in paths
    ]
    assert collect_sorted_rows(
        requests_df.select("url_path", percent_decoded(requests_df.url_path))
    ) == sorted(expected)
