"""Input table schemas and schema validation."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from almoner.errors import InputError

Schema = Mapping[str, str]

CONTACT_FIELDS = {
    "prefix_id": "string",
    "zip_code": "string",
    "town_clean": "string",
    "code_geo": "string",
}
PAYMENT_FIELDS = {
    "contact_id": "bigint",
    "act_date": "date",
    "amount": "double",
    "act_type_id": "string",
}

SCHEMAS: dict[str, Schema] = {
    "cohort": {
        "contact_id": "bigint",
        "calibration": "int",
        "donation": "int",
        "amount": "double",
    },
    "contacts": {"id": "bigint", **CONTACT_FIELDS},
    "acts": {
        "act_id": "bigint",
        **PAYMENT_FIELDS,
        "campaign_id": "string",
        "booked_at": "timestamp_ntz",
    },
    "actions": {
        "contact_id": "bigint",
        "action_date": "date",
        "campaign_id": "string",
        "logged_at": "timestamp_ntz",
    },
    "campaigns": {
        "campaign_id": "string",
        "launch_date": "date",
        "channel_code": "string",
        "brief": "string",
    },
    "scorecards": {
        "scorecard": "string",
        "model_name": "string",
        "term_name": "string",
        "weight": "double",
    },
    "contact_updates": {
        "update_id": "bigint",
        "contact_id": "bigint",
        "changed_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **CONTACT_FIELDS,
    },
    "act_corrections": {
        "correction_id": "bigint",
        "act_id": "bigint",
        "corrected_at": "timestamp_ntz",
        "is_void": "boolean",
        **PAYMENT_FIELDS,
    },
    "act_import_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "raw_line": "string",
    },
    "document_versions": {"doc_id": "bigint", "version_no": "int", "text": "string"},
}

# Optional columns: targeting does not use them, so only the jobs that reference them require them.
METADATA_COLUMNS = {
    "acts": ("act_id", "campaign_id", "booked_at"),
    "actions": ("campaign_id", "logged_at"),
}


def conform_to_schema(
    df: DataFrame, schema: Schema, table_name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Validate ``df`` against ``schema`` and select the declared columns, in the declared order and case.

    A ``timestamp`` column is accepted for ``timestamp_ntz`` and converted using the session time zone.

    Raises:
        InputError: If a column has the wrong type, or is missing and not ``optional``.
    """
    actual_types = {
        name.lower(): "timestamp_ntz" if dtype == "timestamp" else dtype
        for name, dtype in df.dtypes
    }
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in schema.items()
        if actual_types.get(name) != expected_type
        and (name in actual_types or name not in optional)
    ]
    if mismatches:
        raise InputError(
            f"{table_name} does not match its declared schema: {'; '.join(mismatches)}"
        )
    return cast_to_schema(df, schema)


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the ``schema`` columns present in ``df`` and cast them to their declared types."""
    existing_cols = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"cast({name} AS {schema[name]}) AS {name}"
            for name in schema
            if name in existing_cols
        )
    )
