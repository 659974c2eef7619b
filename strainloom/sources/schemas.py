"""The declared schema of every input table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

NUMBER = LongType()
TEXT = StringType()
INSTANT = TimestampType()


class SchemaError(ValueError):
    """Raised when an input table is missing, lacks a column or has a column of the wrong type."""


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Strain columns edited by curators and captured in the change log.
STRAIN_VALUES = {
    "public_id": TEXT,
    "name": TEXT,
    "str_type": TEXT,
    "str_access": TEXT,
    "str_status": TEXT,
    "per_id_per": NUMBER,
}

# Derived strain columns rebuilt by the maintenance jobs.
DERIVED_VALUES = {"owner_xref": TEXT, "mutation_xref": TEXT, "genotype_file": TEXT}

CATALOG_TABLES = {
    "strains": _table(id_str=NUMBER, **STRAIN_VALUES, **DERIVED_VALUES),
    "people": _table(id_per=NUMBER),
    "mutations_strains": _table(str_id_str=NUMBER, mut_id=NUMBER),
    "mutations": _table(id=NUMBER, alls_id_allel=NUMBER, main_type=TEXT, sub_type=TEXT),
    "alleles": _table(
        id_allel=NUMBER, gen_id_gene=NUMBER, mgi_ref=TEXT, alls_form=TEXT, name=TEXT
    ),
    "genes": _table(
        id_gene=NUMBER, chromosome=TEXT, mgi_ref=TEXT, symbol=TEXT, name=TEXT
    ),
    "availabilities_strains": _table(str_id_str=NUMBER, avail_id=NUMBER),
    "cv_availabilities": _table(id=NUMBER, code=TEXT, to_distr=NUMBER),
}

SCHEMAS = CATALOG_TABLES | {
    "protocol_files": _table(
        file_name=TEXT, is_dir=BooleanType(), size_bytes=NUMBER, modified_at=INSTANT
    ),
    "export_files": _table(file_path=TEXT, size_bytes=NUMBER, modified_at=INSTANT),
    "feed_archive": _table(snapshot_date=DateType(), line_no=NUMBER, line_text=TEXT),
    "strain_changes": _table(
        change_id=NUMBER,
        change_kind=TEXT,
        id_str=NUMBER,
        **STRAIN_VALUES,
        changed_at=INSTANT,
        received_at=INSTANT,
    ),
}

PRIMARY_KEYS = {
    "strains": "id_str",
    "people": "id_per",
    "mutations": "id",
    "alleles": "id_allel",
    "genes": "id_gene",
    "cv_availabilities": "id",
}

# (child table, foreign key column, parent table). The source does not enforce these constraints.
FOREIGN_KEYS = (
    ("strains", "per_id_per", "people"),
    ("mutations_strains", "str_id_str", "strains"),
    ("mutations_strains", "mut_id", "mutations"),
    ("mutations", "alls_id_allel", "alleles"),
    ("alleles", "gen_id_gene", "genes"),
    ("availabilities_strains", "str_id_str", "strains"),
    ("availabilities_strains", "avail_id", "cv_availabilities"),
)


def check_schema(
    table: str, actual_schema: StructType, columns: Sequence[str] | None = None
) -> None:
    """Raise `SchemaError` if a declared column is missing or has the wrong type. Check only `columns`, if given."""
    types = {field.name: field.dataType.simpleString() for field in actual_schema}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {types.get(field.name, 'missing')}"
        for field in SCHEMAS[table]
        if (columns is None or field.name in columns)
        and types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"table {table}: " + "; ".join(errors))
