"""Visibility predicates evaluated on raw strain rows. Treat a null result as false."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions.text import contains_any, is_one_of


@dataclass(frozen=True)
class Policy:
    """Codes that determine whether a strain can be published and linked to."""

    public_access: Sequence[str] = rules.PUBLIC_ACCESS
    withheld_access: Sequence[str] = rules.WITHHELD_ACCESS
    archived_status: Sequence[str] = rules.ARCHIVED_STATUS
    arriving_status: Sequence[str] = rules.ARRIVING_STATUS
    unlisted_status: Sequence[str] = rules.UNLISTED_STATUS
    early_release_phrases: Sequence[str] = rules.EARLY_RELEASE_PHRASES
    background_allele: str = rules.BACKGROUND_ALLELE
    case_sensitive: bool = False


DEFAULT_POLICY = Policy()


def has_public_access(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether the strain has a public access code. Case variants are enumerated to allow predicate pushdown."""
    codes = set(policy.public_access)
    if not policy.case_sensitive:
        codes = {
            "".join(chars)
            for code in codes
            for chars in product(*zip(code.upper(), code.lower()))
        }
    return F.col("str_access").isin(sorted(codes))


def is_archived(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether the strain is fully archived."""
    return is_one_of("str_status", policy.archived_status, policy.case_sensitive)


def is_arriving(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether the strain has arrived but is not yet archived."""
    return is_one_of("str_status", policy.arriving_status, policy.case_sensitive)


def is_publishable(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether the strain is eligible for publication to the registry."""
    is_early_release = is_arriving(policy) & contains_any(
        "name", policy.early_release_phrases, policy.case_sensitive
    )
    return has_public_access(policy) & (is_archived(policy) | is_early_release)


def is_linkable(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether other strains may link to the strain. Unlike `is_publishable`, this allows unknown codes."""
    is_withheld = is_one_of("str_access", policy.withheld_access, policy.case_sensitive)
    return ~(
        is_withheld
        | is_one_of("str_status", policy.unlisted_status, policy.case_sensitive)
    )
