from colophon.llm import queries
from colophon.llm.repeated_lines import remove_repeated_lines
from colophon.statements import load_sql
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.samples import documents, collect_dicts, with_conflicting_columns

COMMON = "é" * 39 + "x"
RARE = "r" * 40
SHORT = "é" * 39


def test_query_matches_reference_sql(spark, medium_dir):
    query = queries.line_removals
    assert_matches_sql(query(spark, medium_dir), load_sql(query), medium_dir)


def test_removes_repeated_lines_and_reports_their_indices(spark):
    filler = "\n".join(f"line {n}" for n in range(50_000))
    cases = [
        (1, f"{COMMON}\n{SHORT}\n{RARE}\n{RARE}", f"{SHORT}\n{RARE}\n{RARE}", [0]),
        (2, f"{SHORT}\n \v{COMMON[:-1]}X\r\n\n{RARE}\n", f"{SHORT}\n\n{RARE}\n", [1]),
        (3, f"{COMMON}\n{COMMON}", "", [0, 1]),
        (3, f"{RARE}\n{SHORT}", f"{RARE}\n{SHORT}", []),
        (4, f"{filler}\n{COMMON}\n{SHORT}", f"{filler}\n{SHORT}", [50_000]),
        *[(9, f"{COMMON}\n{RARE}\n{SHORT}", f"{COMMON}\n{RARE}\n{SHORT}", [])] * 2,
        (None, f"{RARE}\n{COMMON}", RARE, [1]),
        (10, COMMON.upper(), COMMON.upper(), []),
        (11, None, None, []),
        (12, "", "", []),
    ]
    docs = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    actual = collect_dicts(remove_repeated_lines(docs, report_as="lost"), clashing=True)
    assert_rows(
        [(row["doc_id"], row["text"], row["lost"]) for row in actual],
        [
            (doc_id, cleaned_text, removed_indices)
            for doc_id, _, cleaned_text, removed_indices in cases
        ],
    )
