"""Schemas for all topics and archived tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def make_schema(**field_types: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def merge_schemas(*schemas: StructType) -> StructType:
    """Merge ``schemas``, deduplicating fields by name and ordering them by first appearance."""
    return StructType(
        list({field.name: field for schema in schemas for field in schema}.values())
    )


WEB_LOG = make_schema(
    timestamp=TIMESTAMP,
    source_ip=STRING,
    destination_ip=STRING,
    destination_hostname=STRING,
    url_path=STRING,
    query_string=STRING,
    request_method=STRING,
    referer=STRING,
    user_agent=STRING,
    response_code=INT,
    response_size=BIGINT,
    request_body=STRING,
)
PROCESS_EVENT = make_schema(
    timestamp=TIMESTAMP,
    hostname=STRING,
    process_id=INT,
    process_name=STRING,
    process_path=STRING,
    command_line=STRING,
    parent_process_id=INT,
    parent_process_name=STRING,
    user_name=STRING,
    process_hash=STRING,
)
FILE_EVENT = make_schema(
    timestamp=TIMESTAMP,
    hostname=STRING,
    file_path=STRING,
    file_name=STRING,
    file_hash=STRING,
    file_size=BIGINT,
    action=STRING,
    process_name=STRING,
    process_id=INT,
)
NETWORK_CONNECTION = make_schema(
    timestamp=TIMESTAMP,
    hostname=STRING,
    process_name=STRING,
    process_id=INT,
    local_address=STRING,
    local_port=INT,
    remote_address=STRING,
    remote_port=INT,
    protocol=STRING,
    direction=STRING,
    bytes_sent=BIGINT,
    bytes_received=BIGINT,
)

_CHAIN_COMMON_FIELDS = make_schema(
    window_time=TIMESTAMP,
    hostname=STRING,
    threat_actor=STRING,
    risk_score=INT,
    exploit_count=BIGINT,
    webshell_count=BIGINT,
    key_theft_count=BIGINT,
    c2_count=BIGINT,
)
INSTANT_DETECTION = make_schema(
    detection_time=TIMESTAMP,
    hostname=STRING,
    source_ip=STRING,
    threat_actor=STRING,
    risk_score=INT,
    url_path=STRING,
    query_string=STRING,
    referer=STRING,
    ioc_context=STRING,
)
WINDOWED_CHAIN = merge_schemas(
    _CHAIN_COMMON_FIELDS,
    make_schema(detection_time=TIMESTAMP, source_ips=STRING, ioc_context=STRING),
)
EXTENDED_CHAIN = merge_schemas(
    _CHAIN_COMMON_FIELDS,
    make_schema(
        earliest_activity=TIMESTAMP,
        latest_activity=TIMESTAMP,
        total_events=BIGINT,
        affected_processes=STRING,
        ioc_context=STRING,
    ),
)
# Producers publish records with all three schemas to the attack-chain topic.
ANY_CHAIN = merge_schemas(WINDOWED_CHAIN, INSTANT_DETECTION, EXTENDED_CHAIN)

METRIC = make_schema(
    window_time=TIMESTAMP,
    analysis_type=STRING,
    threat_actor=STRING,
    hostname=STRING,
    metric_name=STRING,
    metric_value=DOUBLE,
    details=STRING,
)
ALERT = make_schema(
    detection_window=TIMESTAMP,
    hostname=STRING,
    threat_actor=STRING,
    risk_score=INT,
    priority=STRING,
    chain_status=STRING,
    alert_title=STRING,
    exploit_attempts=BIGINT,
    webshells_deployed=BIGINT,
    key_theft_attempts=BIGINT,
    c2_connections=BIGINT,
    ioc_details=STRING,
    alert_generated_at=TIMESTAMP,
)

WEB_TOPIC = "web-logs"
PROCESS_TOPIC = "process-events"
FILE_TOPIC = "file-events"
NETWORK_TOPIC = "network-connections"
CHAIN_TOPIC = "attack-chains"

LOG_TOPICS = {
    WEB_TOPIC: WEB_LOG,
    PROCESS_TOPIC: PROCESS_EVENT,
    FILE_TOPIC: FILE_EVENT,
    NETWORK_TOPIC: NETWORK_CONNECTION,
}
TOPICS = {**LOG_TOPICS, CHAIN_TOPIC: ANY_CHAIN}

# Raw message envelope, shared by all topics and transports.
MESSAGE = make_schema(
    message_id=BIGINT, topic=STRING, payload=STRING, arrived_at=TIMESTAMP
)
REJECTED_MESSAGE = merge_schemas(MESSAGE, make_schema(reason=STRING))

INDICATOR = make_schema(indicator=STRING, kind=STRING, label=STRING)


def make_archive_schema(log_schema: StructType) -> StructType:
    """Extend ``log_schema`` with the record's position in its topic and its broker arrival time."""
    return merge_schemas(
        make_schema(record_id=BIGINT), log_schema, make_schema(arrived_at=TIMESTAMP)
    )


TABLES = {
    "web_logs": make_archive_schema(WEB_LOG),
    "process_events": make_archive_schema(PROCESS_EVENT),
    "file_events": make_archive_schema(FILE_EVENT),
    "network_connections": make_archive_schema(NETWORK_CONNECTION),
    "log_messages": MESSAGE,
    "unsynced_messages": MESSAGE,
    "chain_messages": make_schema(
        message_id=BIGINT, payload=STRING, arrived_at=TIMESTAMP
    ),
    "threat_intel": INDICATOR,
    "intel_updates": merge_schemas(
        make_schema(update_id=BIGINT),
        INDICATOR,
        make_schema(change_type=STRING, effective_at=TIMESTAMP, arrived_at=TIMESTAMP),
    ),
    "request_labels": make_schema(label_id=BIGINT, record_id=BIGINT, malicious=INT),
    "host_verdicts": make_schema(
        verdict_id=BIGINT, hostname=STRING, hour_start=TIMESTAMP, compromised=INT
    ),
}
