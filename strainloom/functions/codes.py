"""Map catalogue codes to registry codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions import ColumnOrName, as_column
from strainloom.functions.text import strip_prefix


def recode(code: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Map a code with a case-sensitive lookup, returning null for unknown codes."""
    entries = [F.lit(text) for entry in mapping.items() for text in entry]
    return F.try_element_at(F.create_map(*entries), code)


def recode_mutation_type(main_type: ColumnOrName, sub_type: ColumnOrName) -> Column:
    """Map a cleaned main type and subtype to the registry type. Unknown main types pass through."""
    main_type = as_column(main_type)
    subtype_cases = [
        F.when(main_type == code, recode(sub_type, subtypes))
        for code, subtypes in rules.MUTATION_SUBTYPES.items()
    ]
    return F.coalesce(
        *subtype_cases, recode(main_type, rules.MUTATION_TYPES), main_type
    )


def override_strain_type(strain_type: ColumnOrName, main_type: ColumnOrName) -> Column:
    """Return the congenic strain type if the record's mutation is congenic, otherwise `strain_type`."""
    is_congenic = as_column(main_type) == rules.CONGENIC_MUTATION
    return F.when(is_congenic, rules.CONGENIC_STRAIN).otherwise(as_column(strain_type))


def _or_default(text: ColumnOrName, default: str) -> Column:
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def default_unknown(code: ColumnOrName) -> Column:
    """Default a null or empty code to the registry's "unknown" code."""
    return _or_default(code, rules.UNKNOWN)


def default_state(state: ColumnOrName) -> Column:
    """Default a null or empty state to frozen embryos, which the registry assumes when no form is listed."""
    return _or_default(state, rules.DEFAULT_STATE)


def prefix_accession(accession: ColumnOrName, corrected: bool = False) -> Column:
    """Prepend the accession prefix to a cleaned value.

    The existing feed prepends it unconditionally. With `corrected`, the prefix appears exactly once,
    and empty values get no prefix.
    """
    prefix = F.lit(rules.ACCESSION_PREFIX)
    if not corrected:
        return F.concat(prefix, accession)
    number = F.nullif(strip_prefix(accession, rules.ACCESSION_PREFIX), F.lit(""))
    return F.coalesce(F.concat(prefix, number), F.lit(""))


def recode_availability(code: ColumnOrName, corrected: bool = False) -> Column:
    """Map an availability form to its registry code, or null. With `corrected`, rederived mice map to embryos."""
    rederived_mapping = {rules.REDERIVED_FORM: rules.DEFAULT_STATE} if corrected else {}
    return recode(code, rules.FORMS | rederived_mapping)
