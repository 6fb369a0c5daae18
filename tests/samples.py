"""Small test tables. All names, titles and malformed records are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from colophon.schema import AREA_VENUES, TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

VENUE_AREAS = [
    (venue, area) for area, venues in AREA_VENUES.items() for venue in venues
]
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)


def parametrize_datasets(*names: str):
    """Parametrize a test's ``data_dir`` fixture over the named datasets."""
    return pytest.mark.parametrize("data_dir", names, indirect=True)


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[type_name])
            for index, (name, type_name) in enumerate(fields)
        }
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables as Parquet. Omitted tables are empty; ``venue_areas`` defaults to ``VENUE_AREAS``."""
    data_dir.mkdir(exist_ok=True)
    tables = {"venue_areas": VENUE_AREAS, **tables}
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_author_lists(data_dir: Path, author_lists: list[list[str]]) -> str:
    """Write a dataset with one paper in the Database area per author list."""
    rows = [
        (f"c/{i}", "Title", authors, "VLDB", "2014")
        for i, authors in enumerate(author_lists)
    ]
    return write_tables(data_dir, inproceedings=rows)


def split_into_blocks(files: dict[int, str], block_size: int) -> list[tuple]:
    encoded = {file_id: text.encode("ISO-8859-1") for file_id, text in files.items()}
    return [
        (file_id, offset, content[offset : offset + block_size])
        for file_id, content in encoded.items()
        for offset in range(0, len(content), block_size)
    ]


# Well-formed edge cases, followed by deliberately malformed records.
EDGE_CASE_RECORDS = [
    '<article mdate="2015-01-01" key="j/1">\n<author>Bob</author><author>Ann</author>'
    "<author>Bob</author><author>bob</author><title>R &amp; D</title>"
    "<journal>TODS</journal><year>2000</year><pages>1-9</pages></article>",
    '<article key="j/2" mdate="2015-01-01"><title></title><journal/></article >',
    '<www key="w/1"><author>Nobody</author><title>Home Page</title></www>',
    '<article key="j/3"><author> Ann </author><author/><author> </author><title>A</title>'
    "<title>B</title><booktitle>X</booktitle><journal>Y</journal><year>n/a</year></article>",
    '<inproceedings key="c/1"><author aux="x">M&uuml;ller</author><author>René</author>'
    "<author>&#345;&#x159;</author><title>On <i>k<sub>2</sub></i>-means</title>"
    "<booktitle>VLDB</booktitle><year>1999</year></inproceedings>",
    "<inproceedings\nkey='c/2'><editor>Ed</editor><title><i>k</i>-d trees</title>"
    "<note><author>Not an author</author></note></inproceedings>",
    '<article key="j/&eacute;/>"/>',
    '<article key=""><title> key="x" &amp;uuml; &lt;i&gt;</title></article>',
    '<article key="j/5"><title><![CDATA[&uuml; </article>]]><!-- &what; --></title></article>',
    '<articles key="x/1"><title>Another tag</title></articles>',
    '<inproceedings key="j/1"><title>The same key in the other table</title></inproceedings>',
    '<article key="j/1"><title>A repeated key</title></article>',
    "<article><title>No key</title></article>",
    '<article key="j/6"><title>&unknown;</title></article>',
    '<article key="j/6"><title>Sound, after a damaged record with its key</title></article>',
    '<article key="j/7" note="&unknown;"/>',
    '<inproceedings key="c/3"><title>R & D</title></inproceedings>',
    '<inproceedings key="c/4"><title>Unclosed</inproceedings>',
    '<article key="j/8"><title>Wrong end</title></inproceedings>',
    '<article key="j/9"><title>Cut o',
    '<inproceedings key="c/5',
    '<inproceedings key="c/6"><year>2001</year></inproceedings>',
]

_EDGE_CASE_NAMES = [
    "",
    " ",
    None,
    "ann",
    "Ann ",
    "René",
    "René",
    "A , B",
    "李雷",
    "\U00020000",
    "～",
]
_EDGE_CASE_YEARS = [
    None,
    "",
    "n/a",
    " 1999",
    "1999a",
    "1999.5",
    "0",
    "-15",
    "9999",
    "199919991999",
]
_EXTREME_YEARS = ["2147483647", "-2147483648"]
_VENUES = [
    "VLDB",
    "PODS",
    "STOC",
    "ISCA",
    "ICML",
    "SIGMOD Conference",
    "Workshop",
    "Days",
]
_EDGE_CASE_VENUES = [
    None,
    "",
    "vldb",
    "VLDB ",
    "XVLDB",
    "Talks@VLDB/PODS",
    "Conference SIGMOD",
]
_WORDS = "fast Joins of the graph Études 3d mining sorted trees".split()


def _random_paper(rng: random.Random) -> tuple:
    names = [f"Name {i}" for i in range(40)] + ["Ann"] * 12 + _EDGE_CASE_NAMES
    years = [str(year) for year in (1949, 1950, 1989, 1999, *range(2000, 2022))]
    return (
        rng.choice(
            [
                None,
                "",
                "Preface.",
                *[", ".join(rng.sample(_WORDS, rng.randint(3, 9)))] * 9,
            ]
        ),
        rng.choices(names, k=rng.choice([0, 1, 1, 2, 2, 3, 3, 4])),
        rng.choice(_VENUES * 3 + _EDGE_CASE_VENUES),
        rng.choice(years * 2 + _EDGE_CASE_YEARS + _EXTREME_YEARS),
    )


def long_author_lists(rng: random.Random) -> list[list[str]]:
    """Generate long overlapping author lists, near-duplicates, and short lists within and across them."""
    members = [f"Member {i:03}" for i in range(230)]
    author_lists = [
        members[:140],
        members[:140],
        members[125:170],
        members[165:200] + ["Ann", "Name 1"],
    ]
    author_lists += [
        members[196:] + ["Twin A"],
        members[196:] + ["Twin B"],
        members[100:190:2],
    ]
    external_authors = [f"Name {i}" for i in range(40)]
    author_lists += [rng.sample(members[120:] + external_authors, 3) for _ in range(60)]
    author_lists += [members[200:228] + ["Visitor A"], members[203:230] + ["Visitor B"]]
    return author_lists


def edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all tables with nulls, duplicates, ties, author skew and author lists long enough to factorize."""
    rng = random.Random(7)
    long_title = [f"word{i}" for i in range(30)]
    journal_papers = [_random_paper(rng) for _ in range(120)]
    conference_papers = [_random_paper(rng) for _ in range(200)]
    for author_list in long_author_lists(rng):
        conference_papers.append(
            ("Report", author_list, rng.choice(_VENUES), str(rng.randint(2008, 2013)))
        )
    conference_papers += [
        ("Chain", [f"Link {n}", f"Link {n + 1}"], "Days", "1975") for n in range(4)
    ]
    for length in (14, 15, 20, 21, 28, 30):
        journal_papers.append((" ".join(long_title[:length]), ["Ann"], "TODS", "2006"))
        conference_papers.append(
            (" ".join(long_title[:length]), ["Ann"], "PODS", "2001")
        )
    journal_papers += journal_papers[:5] + [("Alone", ["Hermit"], "TODS", None)]

    keys = [
        f"{prefix}/{i}" for prefix in "jc" for i in (*range(12), 200, 201, 202, 999)
    ]

    def random_timestamp() -> datetime:
        return NEW_YEAR + timedelta(
            hours=rng.choice([0, 1, 23, 24, 168, 169, 192, 336])
        )

    def random_jitter() -> timedelta:
        return timedelta(microseconds=rng.randint(0, 1))

    changes = []
    for change_id in range(150):
        title, authors, venue, year = _random_paper(rng)
        authors = rng.choice([authors, authors, authors + ["Member 005"], None])
        values = (title, authors, venue, year)
        change_type = rng.choice(["put", "put", "edit", "delete"])
        changed_at = random_timestamp()
        changes.append(
            (
                change_id,
                rng.choice(["article", "inproceedings", "inproceedings", "book"]),
                rng.choice(keys + [None, ""]),
                change_type,
                *((None,) * 4 if change_type == "delete" else values),
                changed_at,
                changed_at + timedelta(hours=rng.choice([-1, 0, 24])) + random_jitter(),
            )
        )
    members = [f"Member {i:03}" for i in range(60, 200)]
    changes.append(
        (150, "article", "j/new", "put", "T", members, "", "2010", NEW_YEAR, NEW_YEAR)
    )
    areas = [None, "UNKNOWN", "database", *AREA_VENUES]
    updates = [
        (i, rng.choice(keys), rng.choice(areas), random_timestamp() + random_jitter())
        for i in range(150)
    ]

    records = EDGE_CASE_RECORDS + [
        f'<inproceedings key="c/{i}"><title>{escape(title or "")}</title>'
        + "".join(
            f"<author>{name}</author>" for name in authors if name and name.isascii()
        )
        + f"<booktitle>{venue or ''}</booktitle><year>{year or ''}</year></inproceedings>"
        for i, (title, authors, venue, year) in enumerate(conference_papers[:60])
    ]
    prolog = '<?xml version="1.0"?>\n<!DOCTYPE bibliography SYSTEM "absent.dtd">\n<bibliography>\n'
    files = {
        4: prolog + "\n".join(records) + "</bibliography>\n",
        9: prolog
        + "".join(reversed(EDGE_CASE_RECORDS))
        + '<article key="j/last"><title>Cut o',
    }
    documents = [
        {
            "_id": "a",
            "title": "É",
            "authors": ["x", None, "", "x"],
            "journal": "J",
            "year": 1999,
        },
        {
            "year": "2000",
            "authors": '["lone"]',
            "_id": "",
            "booktitle": "B",
            "area": "Theory",
        },
        {
            "_id": "a",
            "authors": None,
            "title": None,
            "extra": {"title": "nested", "_id": 1},
        },
        {"_id": 7},
        {"_id": None},
        {"title": "No key"},
        [{"_id": "in a list"}],
        None,
    ]
    json_lines = [json.dumps(document) for document in documents]
    json_lines += [
        "",
        '{"_id": "cut',
        '{"_id": "a"} x',
        '{"_id": "a"},{"_id": "b"}',
        "{'_id': 'a'}",
    ]
    raw_author_lists = [
        '[ "A" , "B"]',
        "[ ]",
        '[ "" , " x " , "A , B"]',
        "bare",
        '[ " ,  , "]]\n',
        '"',
        "",
    ]
    return {
        "articles": [(f"j/{i}", *paper) for i, paper in enumerate(journal_papers)],
        "inproceedings": [
            (f"c/{i}", *paper) for i, paper in enumerate(conference_papers)
        ]
        + [("j/0", *conference_papers[0])],
        "venue_areas": VENUE_AREAS,
        "revised_areas": [
            ("VLDB", "Database"),
            ("PODS", "Theory"),
            ("Days", "Languages"),
        ],
        "paper_changes": changes + changes[:20],
        "area_updates": updates + updates[:20],
        "dump_records": list(
            enumerate(records + ["", "text", '<article key="a"/><article/>'])
        ),
        "dump_blocks": split_into_blocks(files, 100),
        "paper_exports": [
            (2 * i + offset, kind, line)
            for i, line in enumerate(json_lines)
            for offset, kind in enumerate(["article", "inproceedings"])
        ],
        "author_lists": [(f"l/{i}", text) for i, text in enumerate(raw_author_lists)],
    }
