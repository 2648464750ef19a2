"""Check the default permit rules against hard-coded values, since other tests build their SQL from these rules."""

from tablewash.permits import COLUMNS, RULES


def expand_existing_and_proposed(*templates):
    return {
        template.format(state)
        for template in templates
        for state in ("existing", "proposed")
    }


def test_sparse_columns_are_dropped():
    address_cols = {"street_number_suffix", "unit", "unit_suffix"}
    flag_cols = {
        "fire_only_permit",
        "site_permit",
        "structural_notification",
        "tidf_compliance",
    }
    flag_cols |= {"voluntary_soft_story_retrofit"}
    assert set(RULES.drop) == address_cols | flag_cols | {
        "first_construction_document_date"
    }
    assert len(COLUMNS) == 48


def test_dates_are_parsed_and_record_id_is_required():
    stages = ["permit_creation", "filed", "approved", "issued", "current_status"]
    assert set(RULES.dates) == {f"{stage}_date" for stage in stages}
    assert list(RULES.required) == ["record_id"]


def test_missing_values_are_imputed():
    unknown_cols = [
        "application_submission_method",
        "neighborhoods_analysis_boundaries",
        "location",
        "point_source",
    ]
    assert dict(RULES.constants) == {
        "completed_date": "Ongoing",
        **dict.fromkeys(unknown_cols, "Unknown"),
    }
    assert set(RULES.medians) == {
        "estimated_cost",
        "revised_cost",
    } | expand_existing_and_proposed("{}_units")
    building_cols = expand_existing_and_proposed(
        "{}_use",
        "{}_occupancy",
        "number_of_{}_stories",
        "{}_construction_type_description",
    )
    assert (
        set(RULES.modes)
        == {"permit_type_definition", "street_suffix", "supervisor_district", "zipcode"}
        | building_cols
    )
