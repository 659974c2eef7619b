"""Tests for duplicate detection and type prediction. The designations and their typos are synthetic."""

import random
import re
import string

import pytest
from strainloom.plans.curation.prediction import (
    predict_mutation_type,
    predict_strain_type,
)
from tests.catalogs import strain, write_catalog
from tests.comparison import collect_sorted


def make_duplicate_deposits():
    """Generate strains and genotypes for 300 lines; the first 80 get a duplicate deposit, odd keys a sister strain."""
    rng = random.Random(9)

    def make_word(length):
        return "".join(rng.choices(string.ascii_lowercase, k=length))

    def add_typo(name):
        index = rng.randrange(3, len(name) - 1)
        transposed = name[:index] + name[index + 1] + name[index] + name[index + 2 :]
        return rng.choice(
            [name.upper(), name + "b", name[:-1], name + " second entry", transposed]
        )

    strains, genotypes = [], {}
    for key in range(300):
        prefix = f"K7-{make_word(7)}<tm{key % 5}>"
        name = f"{prefix}/{make_word(7)}"
        strains.append(strain(key, key % 20, name))
        genotypes[key] = [key, 9_999]
        if key < 80:
            strains.append(strain(1_000 + key, rng.randrange(20), add_typo(name)))
            genotypes[1_000 + key] = rng.choice([genotypes[key]] * 5 + [[]])
        if key % 2:
            sister_name = rng.choice(
                [f"{prefix}/{make_word(7)}"] * 3 + [None, "not yet named"]
            )
            reused_id = (
                f"EM:{key:05d}" if key % 10 == 1 and "/" in str(sister_name) else None
            )
            strains.append(
                strain(2_000 + key, key % 20, sister_name, public_id=reused_id)
            )
            genotypes[2_000 + key] = genotypes[key]
    strains[0] = (0, None, strains[0][2], "?", "P", "ARCHD", None)
    return strains, genotypes


@pytest.mark.parametrize(
    ("job", "floor"), [(predict_mutation_type, 0.75), (predict_strain_type, 0.65)]
)
def test_held_out_accuracy(spark, medium_sample, tmp_path, job, floor):
    rows = job(spark, medium_sample, str(tmp_path)).collect()
    is_correct = [
        row.known_type == row.predicted_type for row in rows if row.split == "test"
    ]
    assert sum(is_correct) / len(is_correct) >= floor
    assert all(row.predicted_type and 0 < row.confidence <= 1 for row in rows)
    assert collect_sorted(spark.read.parquet(str(tmp_path / "accuracy"))) == [
        (len(is_correct), sum(is_correct) / len(is_correct))
    ]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def make_labeled_strain(key, name, strain_type):
        return key, None, name, strain_type

    held_out = [
        make_labeled_strain(5, "STOCK a", "MSK"),
        make_labeled_strain(-10, None, "IS"),
        make_labeled_strain(2, "STOCK a", "?"),
    ]
    untrained_df = predict_strain_type(
        spark, write_catalog(tmp_path / "untrained", strains=held_out)
    )
    assert {(row.predicted_type, row.confidence) for row in untrained_df.collect()} == {
        (None, None)
    }
    single_class_df = predict_strain_type(
        spark,
        write_catalog(
            tmp_path / "one", strains=[*held_out, make_labeled_strain(1, None, " CON")]
        ),
    )
    assert {
        (row.predicted_type, row.confidence) for row in single_class_df.collect()
    } == {("CON", 1.0)}
