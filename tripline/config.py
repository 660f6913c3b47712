"""Detection rule settings and risk weights. Every job takes these as parameters."""

from dataclasses import dataclass
from datetime import timedelta

UNKNOWN_ACTOR = "Unknown"

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Watermark delay: how long a streaming window waits for out-of-order rows.
ALLOWED_DELAY = timedelta(seconds=10)
# Allowed clock skew: deployed jobs quarantine messages whose event time exceeds their arrival time by more than this.
ALLOWED_LEAD = timedelta(minutes=5)


@dataclass(frozen=True)
class RiskWeights:
    """Points that each signal adds to a risk score, and the maximum score."""

    known_actor: int = 30
    exploit: int = 25
    webshell: int = 20
    key_theft: int = 15
    c2: int = 10
    cap: int = 100


@dataclass(frozen=True)
class Rules:
    """Detection signatures for the four attack stages, and score thresholds for alert escalation."""

    exploit_method: str = "POST"
    exploit_page: str = "toolpane.aspx"

    webshell_stem: str = "spinstall"
    webshell_extension: str = ".aspx"
    webshell_names: tuple[str, ...] = ("xxx.aspx",)

    key_names: tuple[str, ...] = ("MachineKey", "ValidationKey", "DecryptionKey")
    key_dump_names: tuple[str, ...] = ("debug_dev.js",)
    key_tool_process: str = "powershell.exe"
    key_tool_like: str = "%aspnet_regiis%"

    c2_ports: tuple[int, ...] = (4444, 8080, 8443, 9001)
    large_upload_bytes: int = 1_000_000

    web_worker: str = "w3wp.exe"
    command_shells: tuple[str, ...] = ("cmd.exe", "powershell.exe")
    # SMB, RDP and WinRM.
    admin_ports: tuple[int, ...] = (445, 3389, 5985)

    encoded_keywords: tuple[str, ...] = ("spinstall", "machinekey", "layouts")
    encoded_min_length: int = 40
    decoded_display_length: int = 500

    weights: RiskWeights = RiskWeights()
    alert_score: int = 50
    p2_score: int = 75
    p1_score: int = 90
    alert_headline: str = "Attack Detected on "


DEFAULT_RULES = Rules()

# Published indicators for the campaign that the default rules detect: (indicator, kind, label).
BUILT_IN_INDICATORS = (
    ("131.226.2.6", "ip", "Storm-2603"),
    ("134.199.202.205", "ip", "CN-Actor"),
    ("104.238.159.149", "ip", "CN-Actor"),
    ("188.130.206.168", "ip", "CN-Actor"),
    ("107.191.58.76", "ip", "CN-Actor"),
    ("96.9.125.147", "ip", "CN-NoShell"),
    (
        "92bb4ddb98eeaf11fc15bb32e71d0a63256a0ed826a03ba293ce3a8bf057a514",
        "hash",
        "spinstall0.aspx",
    ),
    ("f5b60a8ead96703080e73a1f79c3e70ff44df271", "hash", "spinstall0.aspx"),
    ("fe3a3042890c1f11361368aeb2cc12647a6fdae1", "hash", "xxx.aspx"),
    ("ngrok-free.app", "domain", "ngrok tunnel"),
)
