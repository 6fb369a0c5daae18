"""Test curation of edge-case rows. All papers are synthetic."""

from colophon.plans.queries import curate_collection
from tests.compare import assert_rows
from tests.samples import write_tables


def test_curation_handles_null_keys_duplicate_keys_and_empty_values(spark, tmp_path):
    articles = [
        *[("a", "Joins", ["Ann"], "J", " 2001")] * 2,
        *[("b", "joins.", ["Ann", "", None], "J", "2001")] * 2,
        (None, "Joins", ["Ann"], "J", "2001"),
        ("undated 1", "Joins", ["Ann"], None, "n/a"),
        ("undated 2", "Joins", ["Ann"], None, None),
        *[(f"untitled {n}", None, ["Ann"], "J", "2001") for n in range(2)],
        *[(f"nameless {n}", "Joins", None, "J", "2001") for n in range(2)],
    ]
    curated_df = curate_collection(spark, write_tables(tmp_path, articles=articles))
    assert_rows(
        curated_df.select("pub_key", "year", "n_merged"),
        [
            *[("a", " 2001", 2)] * 2,
            (None, "2001", 0),
            ("undated 1", "n/a", 1),
            *[
                (f"{prefix} {n}", "2001", 0)
                for prefix in ("untitled", "nameless")
                for n in range(2)
            ],
        ],
    )
