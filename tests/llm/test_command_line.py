import pytest

from orderlens import cli
from orderlens.llm import queries
from orderlens.llm.__main__ import main
from orderlens.session import create_local_table
from tests.llm.support import make_corpus
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def run_report(spark, tmp_path):
    def run(name: str, input_dir: str, *options: str):
        assert (
            main([name, "--input", input_dir, "--output", f"{tmp_path}/out", *options])
            == 0
        )
        return spark.read.parquet(f"{tmp_path}/out/{name}")

    return run


def test_every_operator_has_a_subcommand(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    reports = cli.discover_jobs(queries)
    assert len(reports) == 10 and all(name in help_text for name in reports)


def test_index_persists_across_runs(spark, tmp_path, run_report):
    for day, rows in enumerate([[(5, "a b")], [(1, "a  b"), (2, "c")]]):
        make_corpus(spark, rows).write.parquet(f"{tmp_path}/{day}/documents")
        result = run_report(
            "exact_duplicates", f"{tmp_path}/{day}", f"--index={tmp_path}/index"
        )
    assert_same_rows(collect_rows(result, "doc_id", "keep_id"), [(1, 5), (2, 2)])


def test_custom_rules_and_redirects(spark, tmp_path, run_report):
    pages = [(1, "http://alias.test/", None), (2, "http://other.test/", None)]
    tables = {
        "pages": ("page_id long, url string, html string", pages),
        "rules": (
            "host string, path string, verdict string",
            [("bad.test", "/", "block")],
        ),
        "redirects": (
            "url string, target string",
            [("http://alias.test/", "http://bad.test/")],
        ),
    }
    for name, table in tables.items():
        create_local_table(spark, *table).write.parquet(f"{tmp_path}/{name}")
    options = f"--rules={tmp_path}/rules", f"--redirects={tmp_path}/redirects"
    verdicts = run_report("url_verdicts", str(tmp_path), *options)
    assert_same_rows(
        collect_rows(verdicts, "page_id", "verdict"), [(1, "block"), (2, "allow")]
    )


def test_custom_weights_and_budget(spark, tmp_path, run_report):
    make_corpus(
        spark, [(1, "a b", "en", "books"), (2, "b a", "en", "web")]
    ).write.parquet(f"{tmp_path}/documents")
    weights = create_local_table(
        spark, "source string, weight double", [("books", 2.0), ("web", 1.0)]
    )
    weights.write.parquet(f"{tmp_path}/weights")
    mix = run_report(
        "source_mix", str(tmp_path), f"--weights={tmp_path}/weights", "--budget=1.5"
    )
    assert_same_rows(collect_rows(mix, "doc_id", "taken"), [(1, 4), (2, 2)])


def test_fingerprints_ignore_word_order(spark, tmp_path, run_report):
    make_corpus(spark, [(1, "a b"), (2, "b a"), (3, "c")]).write.parquet(
        f"{tmp_path}/documents"
    )
    fingerprints = dict(
        collect_rows(run_report("document_fingerprints", str(tmp_path)))
    )
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]
