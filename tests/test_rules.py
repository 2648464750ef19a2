import json

import pytest

from tablewash import JobConfig, RuleError, Rules, read_rule_file
from tablewash.permits import EXPORT_RULES
from tablewash.sources.files import write_json


def build_rules_config(**overrides):
    defaults = {"cols_to_drop": [], "date_cols": [], "null_handling_config": {}}
    return {
        "data_path": "in",
        "processed_data_path": "out",
        "cleaning_config": defaults | overrides,
    }


def test_empty_rule_lists_are_allowed():
    assert JobConfig.from_document(build_rules_config()) == JobConfig(
        "in", "out", Rules()
    )


def test_config_round_trips_through_json(spark, tmp_path):
    config = JobConfig("in", "out", EXPORT_RULES)
    (tmp_path / "rules.json").write_text(json.dumps(config.to_document()))
    assert read_rule_file(spark, str(tmp_path / "rules.json")) == config


def test_saved_rule_file_is_readable_after_manual_edit(spark, tmp_path):
    path = tmp_path / "rules.json"
    write_json(spark, build_rules_config(), str(path))
    path.write_text(path.read_text().replace('"out"', '"elsewhere"'))
    assert read_rule_file(spark, str(path)).output_path == "elsewhere"


@pytest.mark.parametrize(
    "invalid, named",
    [
        (None, ["must be a mapping"]),
        ({"data_path": "in"}, ["processed_data_path", "cleaning_config"]),
        (
            build_rules_config() | {"data_path": 7, "processed_data_path": " "},
            [": data_path", "processed_data_path"],
        ),
        (build_rules_config() | {"verbose": True}, ["verbose"]),
        (
            build_rules_config() | {"cleaning_config": {}},
            ["cols_to_drop", "date_cols", "null_handling_config"],
        ),
        (
            build_rules_config(cols_to_drop="note", date_cols=[1]),
            ["cols_to_drop", "date_cols"],
        ),
        (
            build_rules_config(
                null_handling_config={"impute_with_category": {"size": 0}}
            ),
            ["impute_with_category"],
        ),
        (
            build_rules_config(
                null_handling_config={"impute_with_mode": {}, "impute_with_mean": []}
            ),
            ["_mode", "_mean"],
        ),
    ],
)
def test_validation_reports_all_errors(invalid, named):
    with pytest.raises(RuleError) as exc_info:
        JobConfig.from_document(invalid)
    assert all(fragment in str(exc_info.value) for fragment in named)


@pytest.mark.parametrize("name", ["rules.json", "rules.yml"])
def test_missing_or_malformed_rule_file_raises(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        read_rule_file(spark, str(tmp_path / name))
    # Intentionally invalid as both JSON and YAML.
    (tmp_path / name).write_text("{key: [")
    with pytest.raises(RuleError, match="not valid"):
        read_rule_file(spark, str(tmp_path / name))


def test_rules_deduplicate_columns_and_reject_bare_string():
    assert Rules(drop=["b", "a", "b"]).drop == ("b", "a")
    with pytest.raises(RuleError, match="must be a list"):
        Rules(required="id")
