"""Read JSON and YAML rule files."""

import json
from typing import Any

from pyspark.sql import SparkSession

from tablewash.rules import JobConfig, RuleError
from tablewash.sources.files import read_text


def read_rule_file(spark: SparkSession, path: str) -> JobConfig:
    """Read and validate a rule file. Paths ending in ``.json`` are parsed as JSON, all others as YAML."""
    parse = _parse_json if path.lower().endswith(".json") else _parse_yaml
    return JobConfig.from_document(parse(read_text(spark, path)))


def _parse_json(text: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError as error:
        raise RuleError(f"The rule file is not valid JSON: {error}") from error


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise RuleError(
            "YAML rule files need PyYAML; install it or write the rules as JSON"
        ) from error
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise RuleError(f"The rule file is not valid YAML: {error}") from error
