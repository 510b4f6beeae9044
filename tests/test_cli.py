import pytest

from litsieve import cli
from tests.support import record, collect_rows, write_shard


@pytest.fixture
def run(spark):
    def run_command(name, *args):
        model_args = (
            ["--model", cli.HASHING_MODEL] if "--model" in cli.COMMANDS[name][1] else []
        )
        return cli.run(spark, cli.parse_args([name, *map(str, args), *model_args]))

    return run_command


def test_embed_defaults_to_sentence_transformer_model():
    assert cli.parse_args(["embed", "review"]).model == "all-mpnet-base-v1"


def test_batch_commands_end_to_end(run, store, tmp_path):
    dump_dir = tmp_path / "dump"
    works_dir = tmp_path / "works"
    write_shard(
        dump_dir / "0.json.gz",
        [record("10.5555/a"), record("10.5555/b", abstract="Other")],
    )
    (tmp_path / "library.csv").write_text("Key,Abstract Note\nK1,heat")

    assert run("check-dump", store.root, dump_dir).first().n_records == 2
    assert run("ingest", dump_dir, works_dir, "--flatten-authors").count() == 2
    assert (
        run("corpus", store.root, works_dir, "--keywords", "cuts", "MORTALITY").count()
        == 1
    )
    assert run("embed", store.root).count() == 1
    assert collect_rows(run("search", store.root, "cuts"), "uuid", "cos_sim") == [
        ("2948d23a2d", 0.5)
    ]
    assert (
        run("missing-fulltext", store.root, tmp_path / "pdfs").first().doi
        == "10.5555/a"
    )
    (tmp_path / "pdfs").mkdir()
    (tmp_path / "pdfs/2948d23a2d.pdf").touch()
    assert (
        run("reading-list", store.root, "cuts", tmp_path / "pdfs").first().position == 1
    )
    assert run("bibliography", store.root, tmp_path / "library.csv").first().id == "K1"
    assert store.read("papers").count() == store.read("bibliography").count() == 1


def test_follow_commands_ingest_new_shards(run, store, tmp_path):
    (tmp_path / "dump").mkdir()
    assert run("follow-works", store.root, tmp_path / "dump").count() == 0
    write_shard(tmp_path / "dump/0.json.gz", [record("10.5555/a")])
    assert (
        run("follow-corpus", store.root, tmp_path / "dump").first().uuid == "2948d23a2d"
    )
    hits = run("search", store.root, "cuts", "--table", "live_papers")
    assert collect_rows(hits, "uuid", "cos_sim") == [("2948d23a2d", 0.5)]

    run("follow-works", store.root, tmp_path / "dump")
    write_shard(tmp_path / "dump/1.json.gz", [record("10.5555/a", title=["Revised"])])
    run("follow-works", store.root, tmp_path / "dump")
    assert collect_rows(
        run("corpus", store.root, store.folder("live_works")), "title"
    ) == [("Revised",)]


def test_predefined_query_result_is_stored_under_query_name(run, store, odd):
    run("query", store.root, "corpus.corpus_funnel", odd)
    assert store.read("corpus_funnel").count() == 7


def test_missing_directory_error_includes_path(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="no dump"):
        run("ingest", tmp_path / "no dump", tmp_path / "works")
