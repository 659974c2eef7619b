"""Unit tests for each rule of the column functions. The malformed strings are synthetic."""

import random
import re
from datetime import date, timedelta

from pyspark.sql import functions as F

from strainloom.functions import codes, files, lines, links, text, times, visibility
from tests.catalogs import DIRTY_TEXTS, NEW_YEAR
from tests.comparison import session_with_settings, evaluate_column_function, make_df


def check(spark, function, cases):
    assert dict(zip(cases, evaluate_column_function(spark, function, cases))) == cases


def test_cleaning_steps_apply_once_and_in_order(spark):
    cases = {
        None: "",
        "\t a \n": "a",
        '""a"': "a",
        '" a "': " a ",
        'a"b': 'a"b',
        "A<SUP>x</Sup>/B{y}": "A<x>/B<y>",
        "<sup>/sup>": ">",
        "{sup}": "<sup>",
        ' "N/A" ': "",
        '" N/A "': " N/A ",
        '"N/A\n"': "\n",
        "n/a": "n/a",
        "unknown": "unknown",
        "Unknown\tat present": "",
        "?": "",
        "--": "--",
        "\u00a0a\tb": "\u00a0a\tb",
    }
    check(spark, text.clean_text, cases)


def test_clean_text_fast_path_matches_reference_implementation(spark):
    def clean_text_reference(value):
        value = (value or "").strip(text.ASCII_WHITESPACE).strip('"')
        value = (
            re.sub("(?ai)</sup>", ">", re.sub("(?ai)<sup>", "<", value))
            .replace("{", "<")
            .replace("}", ">")
        )
        return re.sub(r"(?a)^(Unknown\sat\spresent|N/A|[?/-])$", "", value)

    tokens = [
        "<sup>",
        "</sup>",
        "<SUP>",
        "/sup>",
        "/SUP>",
        "SUP>",
        "N/A",
        *'<>{" \n\x0b-é',
    ]
    rng = random.Random(1)
    values = DIRTY_TEXTS + [
        "".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(8_000)
    ]
    values.append("a<sup>b</sup>" * 20_000)
    assert evaluate_column_function(spark, text.clean_text, values) == [
        clean_text_reference(value) for value in values
    ]


def test_byte_truncation_never_splits_multibyte_character(spark):
    cases = {
        "abcd": "abcd",
        "abcde": "abcd",
        "abcé": "abc",
        "a€b": "a€",
        "ab€": "ab",
        "a😀": "a",
        "": "",
        None: None,
    }
    check(spark, lambda value: text.truncate_to_bytes(value, 4), cases)


def test_ascii_case_conversion_preserves_non_ascii_letters(spark):
    check(spark, text.ascii_lower, {"AbC": "abc", "ÉA": "Éa", None: None})
    check(spark, text.ascii_upper, {"aBc": "ABC", "ßa": "ßA"})


def test_mutation_types_map_to_registry_vocabulary(spark):
    cases = {
        "SP GT": "SM",
        "TM GT": "GT",
        "TM KO": "TM",
        "IN CH": "CI",
        "IN ": "RAD",
        "TG ": "TG",
        "CH TRL": "TP",
    }
    cases |= {
        "CH INS": "INS",
        "CH INV": "INV",
        "CH DEL": "DEL",
        "CH DUP": "DP",
        "CH GT": "CH",
        "CG ": "OTH",
    }
    cases |= {"XX ": "OTH", "sp ": "sp", " GT": ""}
    check(
        spark,
        lambda pair: codes.recode_mutation_type(
            F.split(pair, " ")[0], F.split(pair, " ")[1]
        ),
        cases,
    )


def test_accessions_are_always_prefixed_unless_corrected(spark):
    check(
        spark, codes.prefix_accession, {"5": "MGI:5", "": "MGI:", "MGI:5": "MGI:MGI:5"}
    )
    cases = {
        "5": "MGI:5",
        "": "",
        "MGI:": "",
        "MGI:MGI:5": "MGI:5",
        "mgi:5": "MGI:mgi:5",
    }
    check(spark, lambda value: codes.prefix_accession(value, corrected=True), cases)


def test_visibility_is_case_insensitive_unless_policy_overrides(spark):
    rows = [
        ("p", "archd", None),
        ("P", "ARRD", "Not Yet"),
        ("P ", "NEW", ""),
        ("r", "ARCHD", ""),
        (None, "ARCHD", ""),
    ]
    strains_df = make_df(
        spark, "str_access string, str_status string, name string", rows
    )

    def get_matching_indices(condition):
        return [
            index
            for index, (is_match,) in enumerate(strains_df.select(condition).collect())
            if is_match
        ]

    strict_policy = visibility.Policy(case_sensitive=True)
    assert (
        get_matching_indices(visibility.is_publishable()),
        get_matching_indices(visibility.is_publishable(strict_policy)),
    ) == ([0, 1], [])
    assert (
        get_matching_indices(visibility.is_linkable()),
        get_matching_indices(visibility.is_linkable(strict_policy)),
    ) == ([0, 1, 2], [0, 1, 2, 3])
    assert get_matching_indices(
        visibility.is_publishable(visibility.Policy(early_release_phrases=()))
    ) == [0]


def test_file_key_requires_full_protocol_filename_match(spark):
    cases = dict.fromkeys(
        ["EM00012_geno.pdf", "E12_geno.pdf", "EMM12_geno.pdf", f"E{12:040d}_geno.pdf"],
        12,
    )
    cases |= dict.fromkeys(
        [
            "EM:12_geno.pdf",
            "em12_geno.pdf",
            "EM_geno.pdf",
            "EM12_geno.pdf.bak",
            "EM12_geno.pdf\n",
        ]
    )
    cases |= {f"E{2**63 - 1}_geno.pdf": 2**63 - 1, f"E{2**63}_geno.pdf": None}
    check(spark, files.extract_file_key, cases)


def test_export_names_round_trip_and_invalid_dates_are_null(spark):
    days = [date(2024, 2, 29), date(1, 1, 1), date(9999, 12, 31)]
    check(
        spark,
        files.export_date,
        {f"site/{files.export_name(day)}": day for day in days},
    )
    names = [files.export_name(day) for day in days]
    assert (
        evaluate_column_function(
            spark, lambda name: files.export_name_column(files.export_date(name)), names
        )
        == names
    )
    check(
        spark,
        files.export_date,
        dict.fromkeys(["em_2023_02_29.dat", "em_0000_01_01.dat", "xem_2024_01_01.dat"]),
    )


def test_lists_drop_only_trailing_empty_items(spark):
    check(
        spark,
        links.list_items,
        {",a,,b,,": ["", "a", "", "b"], ",,": None, "": None, None: None},
    )
    check(
        spark,
        lambda ids: links.array_remove_at(links.list_items(ids), F.lit(1)),
        {"a,a,b": ["a", "b"], "a": []},
    )


def test_links_are_html_escaped_only_when_enabled(spark):
    unescaped = links.LinkTemplate("page")
    escaped = links.LinkTemplate("page", gap="  ", escaped=True)
    check(
        spark,
        lambda label: links.render_link(label, unescaped),
        {"<": '<a href="page?keyword=<" target="_blank"><</a>'},
    )
    expected = '<a href="page?keyword=&amp;&quot;"  target="_blank">&amp;&quot;</a>'
    check(spark, lambda label: links.render_link(label, escaped), {'&"': expected})


def test_feed_line_formats_null_as_empty_field(spark):
    check(
        spark,
        lambda value: lines.format_feed_line([value, F.lit("x")]),
        {None: "\tx", " a": " a\tx"},
    )


def test_times_are_floored_in_utc_regardless_of_session_time_zone(spark):
    spark = session_with_settings(
        spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}
    )
    offsets = [
        timedelta(microseconds=-1),
        timedelta(days=91, microseconds=-1),
        timedelta(days=91),
    ]
    timestamps_df = make_df(
        spark, "at timestamp", [(NEW_YEAR + offset,) for offset in offsets]
    )
    result = timestamps_df.select(
        times.elapsed(F.lit(NEW_YEAR), "at", times.DAY), times.utc_day("at")
    ).collect()
    assert result == [
        (-1, date(2023, 12, 31)),
        (90, date(2024, 3, 31)),
        (91, date(2024, 4, 1)),
    ]


def test_removing_rendered_link_matches_rendering_remaining_items(spark):
    rng = random.Random(1)
    template = links.LinkTemplate("https://mice.example/fínd", gap="  ")
    id_lists = [
        "".join(rng.choices([*",,é😀 ", "EM:1", "</a>"], k=rng.randrange(1, 12)))
        for _ in range(300)
    ]
    cases = [
        (ids, index + 1)
        for ids in id_lists
        if ids.strip(",")
        for index in range(ids.rstrip(",").count(",") + 1)
    ]
    actual_col = links.remove_link_at(
        links.render_list("ids", template), F.col("ids"), F.col("position")
    )
    expected_col = links.concat_peer_links(
        links.array_remove_at(links.list_items("ids"), "position"), template
    )
    rows = (
        make_df(spark, "ids string, position int", cases)
        .select(actual_col, expected_col)
        .collect()
    )
    assert [row[0] for row in rows] == [row[1] for row in rows] and "" in {
        row[0] for row in rows
    }
