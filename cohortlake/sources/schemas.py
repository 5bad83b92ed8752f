"""Declared schemas of the input tables. Schemas are never inferred from source files."""

from collections.abc import Container, Mapping

from pyspark.sql.types import DataType, StructField, StructType

_BRONZE_COMMON_COLUMNS = """
    row_id bigint, file_id bigint, ingested_at timestamp_ltz,
    studyid string, domain string, usubjid string"""

_ASSETS_TYPE = "array<struct<location: string, layer: string, record_count: bigint>>"

FILE_SCHEMA = "array<struct<name: string, dtype: string>>"

COLUMN_SPECS = """array<struct<
    name: string, dtype: string, nullable: boolean, is_unique: boolean,
    allowed_values: array<string>, min_value: double, max_value: double, pattern: string>>"""

SCHEMAS = {
    "raw_dm": f"""{_BRONZE_COMMON_COLUMNS},
        subjid string, siteid string, age bigint, ageu string, sex string, race string,
        ethnic string, country string, arm string, armcd string, actarm string,
        rfstdtc string, rfendtc string, dthdtc string, dthfl string""",
    "raw_ae": f"""{_BRONZE_COMMON_COLUMNS},
        aeseq bigint, aeterm string, aedecod string, aebodsys string, aesev string, aeser string,
        aerel string, aeout string, aestdtc string, aeendtc string, aeacn string""",
    "raw_vs": f"""{_BRONZE_COMMON_COLUMNS},
        vsseq bigint, vstestcd string, vstest string, vsorres string, vsorresu string,
        vsstresn double, vsstresu string, vsnrind string, visitnum int, visit string,
        vsdtc string""",
    "raw_lb": f"""{_BRONZE_COMMON_COLUMNS},
        lbseq bigint, lbtestcd string, lbtest string, lborres string, lborresu string,
        lbstresn double, lbstresu string, lbnrind string, lbornrlo double, lbornrhi double,
        visitnum int, visit string, lbdtc string, lbspec string""",
    "raw_cm": f"""{_BRONZE_COMMON_COLUMNS},
        cmseq bigint, cmtrt string, cmdose double, cmdosu string, cmstdtc string,
        cmendtc string""",
    "edc_enrollments": """
        form_id bigint, entered_at timestamp_ltz, studyid string, siteid string, subject_no int,
        gender string, birth_date string, consent_date string, arm string""",
    "study_sites": """
        siteid string, studyid string, site_name string, country string, region string,
        enrollment_target int""",
    "erasure_requests": """
        erasure_id bigint, usubjid string, requested_at timestamp_ltz, reason string""",
    "landing_files": f"""
        file_id bigint, request_id bigint, event_time timestamp_ltz, bucket string,
        object_key string, size_bytes bigint, head_status int, contract_id bigint,
        file_schema {FILE_SCHEMA}, body string""",
    "contract_versions": f"""
        contract_id bigint, contract_name string, version string, domain string,
        compatibility_mode string, column_specs {COLUMN_SPECS}, created_at timestamp_ltz""",
    "lineage_events": f"""
        event_id string, event_type string, event_time timestamp_ltz, triggered_by string,
        input_assets {_ASSETS_TYPE}, output_assets {_ASSETS_TYPE}, transformation_logic string,
        validation_status string, records_rejected bigint, duration_seconds double""",
    "run_events": "message_id bigint, received_at timestamp_ltz, payload string",
}


def column_types(table: str) -> dict[str, str]:
    """Map each declared column of a table to its type name."""
    fields = StructType.fromDDL(SCHEMAS[table])
    return {field.name: field.dataType.simpleString() for field in fields}


def build_schema(types: Mapping[str, str], without: Container[str] = ()) -> StructType:
    """Build a schema from a column-to-type mapping, excluding the columns in ``without``."""
    columns = ((name, dtype) for name, dtype in types.items() if name not in without)
    return StructType(
        [StructField(name, DataType.fromDDL(dtype)) for name, dtype in columns]
    )
