from tallyworks.llm.__main__ import QUERIES, main


def test_cli_runs_query_by_name(spark, corpus_tables, sample_documents, root, capsys):
    assert len(QUERIES) == 10
    main(["quality_verdicts", corpus_tables, root])
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == len(
        sample_documents
    )
