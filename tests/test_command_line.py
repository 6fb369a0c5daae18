from colophon.__main__ import main
from colophon.registry import all_queries
from tests.compare import assert_rows
from tests.samples import EDGE_CASE_RECORDS


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())


def test_report_from_an_xml_file(tmp_path, output, capsys):
    xml_path = tmp_path / "dump.xml"
    declaration = '<?xml version="1.0" encoding="ISO-8859-1"?>'
    xml_path.write_text(
        f"{declaration}<dump>{''.join(EDGE_CASE_RECORDS)}</dump>", encoding="ISO-8859-1"
    )
    main(["load", str(xml_path), output.folder.path])
    assert "n_malformed" in capsys.readouterr().out
    main(["report", str(xml_path), output.folder.path])
    assert "Müller" in capsys.readouterr().out
    counts_df = (
        output.read("report").filter("question = 'publication_counts'").drop("question")
    )
    assert_rows(counts_df, [("article", 7.0), ("inproceedings", 4.0)])


def test_run_writes_result_to_output(empty_dir, output):
    main(["run", "publication_counts", empty_dir, "--output", output.folder.path])
    assert_rows(
        output.read("publication_counts"), [("article", 0), ("inproceedings", 0)]
    )
