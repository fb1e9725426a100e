"""Load ingestion configs from YAML files. See the README for an example."""

from collections.abc import Mapping
from functools import partial

import yaml

from smeltery.catalog import Namespace
from smeltery.documents import (
    as_mapping,
    build_from_config,
    validate_keys,
    substitute_variables,
    located,
)
from smeltery.operators.payloads import Payload
from smeltery.plans.spec_files import parse_expectations
from smeltery.sources.messages import create_message_source
from smeltery.storage import StoragePath
from smeltery.streaming.bronze import Ingestion, bronze_table

_REQUIRED_KEYS = ("source", "payload", "table")
_OPTIONAL_KEYS = ("expectations", "rescue")


def load_ingestion(
    namespace: Namespace, path: str, variables: Mapping[str, str] | None = None
) -> Ingestion:
    """Load and validate an ingestion config targeting `namespace`, without reading any messages.

    `variables` are substituted for `${name}` placeholders in the source section, which keeps
    endpoints and credentials out of the file.
    """
    config_file = StoragePath(namespace.spark, path)
    with located(config_file.name):
        if not config_file.exists():
            raise ValueError("there is no such file")
        config = as_mapping(yaml.safe_load(config_file.read_text()))
        validate_keys(config, _REQUIRED_KEYS + _OPTIONAL_KEYS, _REQUIRED_KEYS)
        with located("source"):
            source = create_message_source(
                substitute_variables(as_mapping(config["source"]), variables or {})
            )
        with located("payload"):
            payload = build_from_config(Payload, config["payload"])
            payload.check()
        with located("table"):
            table = build_from_config(partial(bronze_table, namespace), config["table"])
        expectations = parse_expectations(config.get("expectations"))
    parse = payload.to_bronze_with_rescue if config.get("rescue") else payload.to_bronze
    return Ingestion(source, parse, table, expectations)
