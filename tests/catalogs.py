"""Small test catalogues. All rows are synthetic, and much of the text is deliberately malformed."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from strainloom.sources.schemas import SCHEMAS

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
LARGEST_KEY = 2**63 - 1


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a Parquet file using the input table's schema. Omitted trailing columns are null."""
    schema = to_arrow_schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_catalog(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a catalogue and return its path. Unspecified tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def strain(
    key: int, owner: int | None = 1, name: str = "line", public_id: str | None = None
) -> tuple:
    """Build a row for a public, archived strain."""
    return key, public_id or f"EM:{key:05d}", name, "MSR", "P", "ARCHD", owner


def make_change(
    change_id: int, key: int, day: float, status: str | None = "ARCHD", delay: float = 0
) -> tuple:
    """Build an update dated `day` days after `NEW_YEAR`, received `delay` days later; a delete if `status` is None."""
    values = (f"EM:{key:05d}", "line", "MSR", "P", status, 1) if status else (None,) * 6
    changed_at = NEW_YEAR + timedelta(days=day)
    return (
        change_id,
        "U" if status else "D",
        key,
        *values,
        changed_at,
        changed_at + timedelta(days=delay),
    )


def make_protocol_file_row(name: str, day: float = 0) -> tuple:
    """Build a row of the protocol directory listing."""
    return name, False, 100, NEW_YEAR + timedelta(days=day)


def make_genotype_tables(genotypes: dict[int, Iterable[int]]) -> dict[str, list[tuple]]:
    """Build tables that link each strain to the given alleles, with one mutation per allele."""
    links = [(key, allele) for key, alleles in genotypes.items() for allele in alleles]
    alleles = sorted({allele for _, allele in links})
    return {
        "strains": [strain(key) for key in genotypes],
        "people": [(1,)],
        "mutations_strains": links,
        "mutations": [(allele, allele, "TM") for allele in alleles],
        "alleles": [
            (allele, 1, str(allele), f"Abc<tm{allele}>", "targeted")
            for allele in alleles
        ],
        "genes": [(1, "1", "900", "Abc", "abc gene")],
    }


# Ten strains with hand-computed expected results. Each exercises a rule named in the tests.
WORKED_EXAMPLE = {
    "strains": [
        (*values, "stale", "stale", "stale")
        for values in [
            (1, "EM:00001", ' "B6-Abc<SUP>tm1</sup>" ', "MSR", "P", "ARCHD", 1),
            (2, "EM:00002", "Def{tm1a(EUCOMM)}", None, "P", "ARRD", 1),
            (3, "EM:00003", "plain", "MSR", "P", "ARING", 1),
            (4, "EM:00004", "Not Yet named", "MSR", "P", "ARING", 8),
            (5, "EM:00005", "N/A", "MSR", "P", "ARCHD", 8),
            (6, "EM:00006", "restricted", "MSR", "R", "ARCHD", 2),
            (7, "EM:00007", "no mutation", "MSR", "P", "ARCHD", 2),
            (8, "EM:00008", "null access", "MSR", None, "ARCHD", 1),
            (9, "EM:00009", "lone id", "MSR", "P", "ARRD", 3),
            (10, None, "no id", "MSR", "P", "ARRD", 3),
        ]
    ],
    "people": [(1,), (2,), (3,), (8,)],
    "mutations_strains": [
        (1, 20),
        (2, 20),
        (2, 21),
        (3, 21),
        (4, 22),
        (5, 23),
        (5, 24),
        (6, 20),
        (9, 22),
    ],
    "mutations": [
        (20, 10, "TM", "GT"),
        (21, 11, "CG"),
        (22, 12, "IN"),
        (23, 13, "CH", "TRL"),
        (24, 13, " SP "),
    ],
    "alleles": [
        (10, 100, "500", "Abc<sup>tm1</sup>", "targeted 1"),
        (11, 101, None, "Def{x}", "-"),
        (12, 100, "502", "NOD", "/"),
        (13, 100, "MGI:503", "Ghi", "unknown"),
    ],
    "genes": [
        (100, "11", "900", "Abc", "abc gene"),
        (101, None, None, "?", "Unknown at present"),
    ],
    "cv_availabilities": [
        *((key, code, 1) for key, code in enumerate("LESOCRX", 1)),
        (8, "L", 0),
    ],
    "availabilities_strains": [(1, 1), (1, 3), (1, 6), (2, 6), (4, 8), (5, 2), (5, 7)],
    "protocol_files": [
        make_protocol_file_row(f"{stem}_geno.{extension}")
        for stem, extension in [
            ("EM00001", "pdf"),
            ("EM1", "pdf"),
            ("E2", "pdf"),
            ("EM:00003", "pdf"),
            ("EM00004", "PDF"),
            ("EMM6", "pdf"),
            ("EM99999", "pdf"),
        ]
    ],
    "feed_archive": [
        (date(2024, 4, 1), 1, "old"),
        (date(2024, 4, 2), 1, "newer"),
        (date(2024, 4, 2), 5, ""),
    ],
}

DIRTY_TEXTS = [
    *(
        None,
        "",
        " ",
        '"',
        '" a "',
        '"N/A\n"',
        "N/A",
        "n/a",
        "?",
        "-",
        "/",
        "--",
        "Unknown\x0bat\tpresent",
        "unknown",
    ),
    *(
        "a\tb",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\u00a0x\u00a0",
        "x\u2028",
        "\ufeffmark",
        "<sup>/sup>",
        "A<SUP>b</Sup>{c}",
    ),
    *("😀/ÉÉ", "back\\slash $1 %s", "nul\x00byte", "pasted note " * 400),
]


class _EdgeCaseCatalog:
    """Generates random tables with nulls, duplicates, ties, boundary keys and groups that exceed the byte limit."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.keys = [-LARGEST_KEY - 1, -3, 0, *range(1, 240), 2**40, LARGEST_KEY]
        self.symbols = [f"Ab{number}<tm{number % 3}>" for number in range(40)] + [
            "Tg(Abq1-cre)2Loz",
            "cre)2Loz",
        ]

    def pick(self, *choices):
        return self.random.choice(choices)

    def dirty(self, value, probability: float = 0.25):
        return (
            self.random.choice(DIRTY_TEXTS)
            if self.random.random() < probability
            else value
        )

    def some_key(self, num_keys: int) -> int | None:
        """Return a foreign key from a skewed distribution that includes null and dangling keys."""
        return self.pick(
            1, 1, 1, 2, None, 9_999, *self.random.sample(range(num_keys), 8)
        )

    def strain_values(self, key: int) -> tuple:
        number = self.random.randrange(300)
        public_id = self.pick(
            *[f"EM:{key:05d}"] * 6,
            f"em:{number}",
            f"EM:EM:{number:05d}",
            f"EM:{number:05d},EM:00001,",
            self.pick("EM:000", "EM:0", ",", '<b a="1">&', "EM:00001"),
            *[f"EM:{number:05d}" + self.pick("é", "€", "😀") * 400] * 4,
        )
        mentions = " ".join(self.random.sample(self.symbols, self.pick(1, 2)))
        name = self.pick(
            f"K7-{mentions}/Ba{number % 12}",
            f"STOCK Ab1<sup>tm1</sup> (eucomm) line/Col{number % 30}",
        )
        return (
            self.dirty(public_id, 0.1),
            self.dirty(name),
            self.dirty(self.pick("MSR", "MSK", " CON", "IS")),
            self.pick(*"PPPPPPPPpRcX", "P ", None),
            self.pick(
                *["ARCHD"] * 7,
                "archd",
                "ARRD",
                "ARING",
                "EVAL",
                "tna",
                "ARCHD\n",
                "",
                None,
            ),
            self.some_key(14),
        )

    def stored_links(self) -> str | None:
        labels = [
            self.pick(
                "EM:00001", "EM:00002", "EM:0000", "", "a\nb", 'target="_blank">x'
            )
            for _ in range(3)
        ]
        links = ", ".join(
            f'<a href="x" target="_blank">{label}</a>' for label in labels
        )
        return self.pick(None, None, "", links, links[:-3])

    def moment(self) -> datetime:
        days = self.pick(0, 14, 17, 31, 45, 60, 91, 152, 182)
        micros = self.pick(0, 0, 0, -1, 1, 1_500_000)
        return NEW_YEAR + timedelta(days=days, microseconds=micros)

    def changes(self) -> list[tuple]:
        rows = []
        for change_id in self.random.sample(range(-50, 2_000), 420):
            key = self.pick(5, self.pick(*self.keys), self.random.randrange(300))
            kind = self.pick(*"UUUUUIDd", "")
            changed_at = self.moment()
            delay = self.pick(
                0,
                0.5,
                -0.5,
                3_600.9,
                3_601,
                14 * 86_400 + 0.9,
                14 * 86_400 + 1,
                70 * 86_400,
            )
            rows.append(
                (
                    change_id,
                    kind,
                    key,
                    *self.strain_values(key),
                    changed_at,
                    changed_at + timedelta(0, delay),
                )
            )
        return rows + self.random.choices(rows, k=60)

    def protocol_files(self) -> list[tuple]:
        templates = ["EM{}_geno.pdf", "E{:030d}_geno.pdf", "EMM{}_geno.pdf"]
        templates += ["EM{}_geno.pdf\n", "EM:{}_GENO.pdf", "._{}.crc"]
        names = {
            self.pick(*templates).format(self.random.randrange(260)) for _ in range(260)
        }
        names |= {f"EM{5:0{width}d}_geno.pdf" for width in range(1, 60)}
        names |= {
            f"EM{LARGEST_KEY}_geno.pdf",
            f"EM{LARGEST_KEY + 1}_geno.pdf",
            "EM５_geno.pdf",
            "_a%20 b*[",
            "é" * 200,
        }
        names |= {"", ".", "..", "sub/EM3_geno.pdf"}
        return [
            (name, self.random.random() < 0.1, self.pick(0, 7), self.moment())
            for name in sorted(names)
        ]

    def export_files(self) -> list[tuple]:
        days = [f"2024_02_{day:02d}" for day in range(20, 32)]
        days += ["0001_01_01", "0000_01_01", "1582_10_10", "2024_13_01"]
        names = [f"em_{day}.dat" for day in days] + [
            "em_",
            "emx",
            "em_2024_03_05.dat\n",
            "xem_2024_03_09.dat",
        ]
        paths = {
            self.pick("", "a/", "a/b/", "em_old/") + self.pick(*names)
            for _ in range(90)
        }
        return [(path, self.pick(0, 5, 5, 5), self.moment()) for path in sorted(paths)]

    def archive(self) -> list[tuple]:
        rows = []
        for day in (0, 1, 29, 30, 91, 92, 150, 182, 200):
            line_no = -5
            for _ in range(self.pick(20, 90, 100)):
                fields = [
                    self.pick("", "EM:00001", f"EM:{self.random.randrange(25):05d}"),
                    self.pick("a", "a", "é\r"),
                ]
                fields += ["", self.pick("EM", "EM", "LM")] + [""] * 9
                line_no += self.pick(1, 1, 40)
                field_count = (
                    self.pick(1, 1, 4, 6, 7, 9, 13)
                    if self.random.random() < (1 if day == 29 else 0.3)
                    else 12
                )
                rows.append(
                    (
                        NEW_YEAR.date() + timedelta(day),
                        line_no,
                        "\t".join(fields[:field_count]),
                    )
                )
        return rows

    def strains(self, file_names: list[str]) -> list[tuple]:
        def make_stale_values() -> tuple:
            return (
                self.stored_links(),
                self.stored_links(),
                self.pick(None, "", self.pick(*file_names)),
            )

        return [
            (key, *self.strain_values(key), *make_stale_values()) for key in self.keys
        ]

    def mutations(self) -> list[tuple]:
        def make_mutation(key: int) -> tuple:
            allele = key % 48 if key < 60 else self.some_key(48)
            main_type = self.dirty(self.pick(*"SP TM IN TG CH CH CG XX tm".split()))
            return (
                key,
                allele,
                main_type,
                self.dirty(self.pick(*"GT CH TRL INS INV DEL DUP KO".split())),
            )

        return [make_mutation(key) for key in range(70)]

    def alleles(self) -> list[tuple]:
        rows = []
        for key, symbol in enumerate(
            [*self.symbols, "NOD", "nod", "NOD ", None, " Ab2{tm2}", "Ab/cde"]
        ):
            gene = self.some_key(12) if key > 2 else 1
            accession = self.dirty(self.pick("7", "007", "MGI:MGI:7", "mgi:8", "MGI:"))
            rows.append((key, gene, accession, symbol, self.dirty("x")))
        near_duplicates = [
            (-1 - key, key % 15, f"mgi:0{ref}", f" {symbol}")
            for key, _, ref, symbol, _ in rows[:40]
        ]
        return rows + near_duplicates

    def tables(self) -> dict[str, list[tuple]]:
        pick, dirty = self.pick, self.dirty
        files = self.protocol_files()
        strain_keys = [*self.keys, None, 250, 260]
        hot_key_links = [(7, key) for key in range(70)]
        return {
            "strains": self.strains([name for name, *_ in files]),
            "people": [(key,) for key in (*range(12), 500)],
            "mutations_strains": [
                (pick(*strain_keys), self.some_key(70)) for _ in range(800)
            ]
            + hot_key_links,
            "mutations": self.mutations(),
            "alleles": self.alleles(),
            "genes": [
                (
                    key,
                    dirty(pick("1", " 1", "X")),
                    dirty(str(key % 9)),
                    dirty("G"),
                    dirty("gene"),
                )
                for key in range(12)
            ],
            "cv_availabilities": [
                (-key, code, pick(1, 1, 1, 1, 1, 0, 2, None))
                for key, code in enumerate([*"LRTESOCLls", None])
            ],
            "availabilities_strains": [
                (
                    pick(7, *self.random.sample(strain_keys, 6)),
                    pick(None, *range(-10, 2)),
                )
                for _ in range(600)
            ],
            "protocol_files": files,
            "export_files": self.export_files(),
            "feed_archive": self.archive(),
            "strain_changes": self.changes(),
        }


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables that meet only the schema's guarantees: keys are unique and duplicate changes are identical."""
    return _EdgeCaseCatalog(seed).tables()
